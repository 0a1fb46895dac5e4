"""Selections over the crawl table: feeds, successful pages, newest pages.

Every filter is on a stored column, so it reaches the parquet scan (or the
database, for JDBC sources).  Newest-first listings use a bounded top-k
(``TakeOrderedAndProject``) whenever a limit is given; an unlimited listing
numbers rows with a distributed sort instead of a single-partition window.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.session import ensure_checkpoint_dir

SUCCESS = "SUCC"


def is_success() -> F.Column:
    """Exactly 'SUCC'; null, other case and padded values do not qualify.

    A plain equality, so the filter is pushed into the scan (null is not true).
    """
    return F.col("status") == F.lit(SUCCESS)


def newest(df: DataFrame, n: int, key: str = "crawl_no") -> DataFrame:
    """The n rows of ``df`` with the largest (unique) ``key``, newest first.

    Two passes: the n-th largest key is found from the key column alone, then
    rows are read with ``key >= kth``, a filter parquet statistics use to skip
    row groups, so wide columns such as page text are read for about n rows
    instead of the whole feed.
    """
    if n <= 0:
        return df.limit(0)
    kth = df.select(key).orderBy(F.col(key).desc()).limit(n).agg(F.min(key)).first()[0]
    if kth is None:
        return df.limit(0)
    return df.where(F.col(key) >= F.lit(kth)).orderBy(F.col(key).desc()).limit(n)


def feed_select(crawl: DataFrame, seed_no: int, cols: list[str]) -> DataFrame:
    """Chosen columns of one feed's pages, whatever their status."""
    return crawl.where(F.col("seed_no") == seed_no).select(*cols)


def successful_since(crawl: DataFrame, seed_no: int, after: int = 0) -> DataFrame:
    """``seed_no = s AND status = 'SUCC' AND crawl_no > after``."""
    return crawl.where((F.col("seed_no") == seed_no) & is_success() & (F.col("crawl_no") > after))


def page_lookup(crawl: DataFrame, crawl_no: int) -> DataFrame:
    """The row with the given key (no rows when absent)."""
    return crawl.where(F.col("crawl_no") == crawl_no)


def latest_pages(
    crawl: DataFrame, seed_no: int, n: int | None = 100, offset: int = 0
) -> DataFrame:
    """A feed newest first, any status, with a 1-based ``rank`` and paging."""
    feed = feed_select(crawl, seed_no, crawl.columns)
    if n is not None:
        # bounded: only offset + n rows ever leave the scan tasks
        top = newest(feed, offset + n)
        ranked = top.withColumn(
            "rank", F.row_number().over(Window.orderBy(F.col("crawl_no").desc())).cast("int")
        )
        return ranked.where(F.col("rank") > offset)
    return number_rows(feed.orderBy(F.col("crawl_no").desc()), "rank").where(
        F.col("rank") > offset
    )


def number_rows(sorted_df: DataFrame, name: str) -> DataFrame:
    """Append a 1-based position in the sort order, computed across partitions.

    A global sort leaves range partitions in order; ``monotonically_increasing_id``
    holds each row's partition in its upper bits and its place within the
    partition in the lower 33.  The tagged rows are checkpointed so the ids
    stay fixed, and a position is the row's place plus the sizes of all
    earlier partitions, from a table with one row per partition.
    """
    ensure_checkpoint_dir(sorted_df.sparkSession)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    place = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg((F.max(place) + 1).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        *sorted_df.columns, (F.col("_offset") + place + 1).cast("int").alias(name)
    )


def latest_successful(
    crawl: DataFrame, seed_no: int, col: str = "anchor_text", n: int = 20
) -> DataFrame:
    """The n newest successful rows of a feed: ``(crawl_no, text)``."""
    if col not in ("anchor_text", "page_text"):
        raise ValueError("col must be anchor_text or page_text")
    feed = crawl.where((F.col("seed_no") == seed_no) & is_success())
    return newest(feed, n).select("crawl_no", F.col(col).alias("text"))


def newest_since(crawl: DataFrame, seed_no: int, after: int = 0, n: int = 100) -> DataFrame:
    """One poll of a feed reader: the newest n successful texts above ``after``."""
    return newest(successful_since(crawl, seed_no, after), n).select("crawl_no", "page_text")


def high_water_mark(crawl: DataFrame) -> DataFrame:
    """Per feed, the largest successful key, or 0 when the feed has none."""
    return crawl.groupBy("seed_no").agg(
        F.coalesce(F.max(F.when(is_success(), F.col("crawl_no"))), F.lit(0))
        .cast("bigint")
        .alias("crawl_no")
    )


_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def sql_view(
    spark: SparkSession, df: DataFrame, view: str, sql: str, drop: tuple[str, ...] = (), **args
) -> DataFrame:
    """Register ``df`` (minus ``drop``) as a temporary view and run ``sql`` on it.

    ``sql`` may use named parameters (``:bound``) bound from ``args``.
    """
    if not _IDENT.match(view):
        raise ValueError(f"invalid view name {view!r}")
    df.drop(*drop).createOrReplaceTempView(view)
    return spark.sql(sql, args=args or None)


def token_size_filter(docs: DataFrame, tokens_col: str, min_size: int = 1) -> DataFrame:
    """Add ``token_size`` and keep rows with at least ``min_size`` tokens."""
    size = F.coalesce(F.size(tokens_col), F.lit(0)).cast("int")
    return docs.withColumn("token_size", size).where(F.col("token_size") >= min_size)
