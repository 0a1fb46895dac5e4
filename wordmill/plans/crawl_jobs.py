"""Crawl-table selections: incremental-read filters, newest pages, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import abbreviate
from wordmill.operators import crawl as ops
from wordmill.plans.common import crawl


def successful_pages_since(spark: SparkSession, data_dir: str, seed_no: int = 9, after: int = 0) -> DataFrame:
    """A feed's successful pages above a key: the filter behind incremental reads."""
    return ops.successful_since(crawl(spark, data_dir), seed_no, after).select(
        "crawl_no", "seed_no", "anchor_text", "page_text", "reg_date"
    )


def page_by_crawl_no(spark: SparkSession, data_dir: str, crawl_no: int = 1) -> DataFrame:
    """One crawled page by key, all columns."""
    return ops.page_lookup(crawl(spark, data_dir), crawl_no)


def feed_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the largest successful key (0 when none): where reading resumes."""
    return ops.high_water_mark(crawl(spark, data_dir))


def latest_feed_pages(
    spark: SparkSession, data_dir: str, seed_no: int = 3, n: int | None = 100, offset: int = 0
) -> DataFrame:
    """A feed newest first, any status, with paging."""
    return ops.latest_pages(crawl(spark, data_dir), seed_no, n, offset).select(
        "rank", "crawl_no", "anchor_text", "page_text"
    )


def latest_successful_texts(
    spark: SparkSession, data_dir: str, seed_no: int = 9, col: str = "anchor_text", n: int = 20
) -> DataFrame:
    """The newest n successful anchor or page texts of a feed."""
    return ops.latest_successful(crawl(spark, data_dir), seed_no, col, n)


def newest_since_batch(
    spark: SparkSession, data_dir: str, seed_no: int = 9, after: int = 0, n: int = 100
) -> DataFrame:
    """One feed-reader poll: the newest n successful page texts above ``after``."""
    return ops.newest_since(crawl(spark, data_dir), seed_no, after, n)


CRAWL_RANGE_SQL = "SELECT * FROM {view} WHERE crawl_no > :bound"


def crawl_sql_view(spark: SparkSession, data_dir: str, view: str = "crawl", bound: int = 1000) -> DataFrame:
    """The crawl table as a SQL view (carried-only columns dropped) and a key-range query."""
    return ops.sql_view(
        spark,
        crawl(spark, data_dir),
        view,
        CRAWL_RANGE_SQL.format(view=view),
        drop=("url", "anchor_img", "page_date", "page_title"),
        bound=bound,
    )


def abbreviated_page_text(spark: SparkSession, data_dir: str, max_len: int = 30) -> DataFrame:
    """Page texts longer than ``max_len`` become ``length:<n>``."""
    return crawl(spark, data_dir).select("crawl_no", abbreviate(F.col("page_text"), max_len).alias("label"))


# Expected results as DuckDB SQL (tables registered as views) stating what each job returns
# with its default parameters; the tests compare the jobs with it.

SUCCESSFUL_PAGES_SINCE_SQL = """
SELECT crawl_no, seed_no, anchor_text, page_text, reg_date FROM crawl_pages
WHERE seed_no = 9 AND status = 'SUCC' AND crawl_no > 0
"""

PAGE_BY_CRAWL_NO_SQL = "SELECT * FROM crawl_pages WHERE crawl_no = 1"

FEED_HIGH_WATER_MARK_SQL = """
SELECT seed_no, CAST(coalesce(max(CASE WHEN status = 'SUCC' THEN crawl_no END), 0) AS BIGINT) AS crawl_no
FROM crawl_pages GROUP BY seed_no
"""

LATEST_FEED_PAGES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, crawl_no, anchor_text, page_text FROM (
  SELECT row_number() OVER (ORDER BY crawl_no DESC) AS rank, crawl_no, anchor_text, page_text
  FROM crawl_pages WHERE seed_no = 3) WHERE rank <= 100
"""

LATEST_SUCCESSFUL_TEXTS_SQL = """
SELECT crawl_no, anchor_text AS text FROM crawl_pages
WHERE seed_no = 9 AND status = 'SUCC' ORDER BY crawl_no DESC LIMIT 20
"""

NEWEST_SINCE_BATCH_SQL = """
SELECT crawl_no, page_text FROM crawl_pages
WHERE seed_no = 9 AND status = 'SUCC' AND crawl_no > 0 ORDER BY crawl_no DESC LIMIT 100
"""

CRAWL_SQL_VIEW_SQL = """
SELECT crawl_no, anchor_text, status, seed_no, reg_date, upd_date, page_text, parsed_page_date
FROM crawl_pages WHERE crawl_no > 1000
"""

ABBREVIATED_PAGE_TEXT_SQL = """
SELECT crawl_no, CASE WHEN length(page_text) > 30 THEN 'length:' || CAST(length(page_text) AS VARCHAR)
                      ELSE page_text END AS label
FROM crawl_pages
"""
