"""The points store: a day-partitioned parquet table of time-series points.

* :func:`counts_to_points` turns count tables into long points rows;
* :func:`write_points` writes with dynamic partition overwrite, so
  rewriting a day replaces exactly that day's partition;
* :func:`append_points` appends;
* :func:`upsert_points` merges so one point remains per series and time
  (the largest value), touching only the days present in the new points;
* :func:`replace_days` puts new points in the place of whole days;
* :func:`roll_up` merges old points into hourly sums;
* :func:`line_protocol` renders points as line-protocol text for bulk
  export, escaping tag values.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from wordmill.session import ensure_checkpoint_dir, folder_names, path_exists
from wordmill.sources.schemas import POINT_COLUMNS, POINTS_SCHEMA, SERIES_KEYS

IDENTITY = [*SERIES_KEYS, "time"]


def counts_to_points(
    counts: DataFrame,
    time: Column,
    measurement: str,
    tags: dict[str, Column],
    field: str,
    value: Column,
) -> DataFrame:
    """Long points rows from a count table; missing tags are null."""
    seed = tags.get("seed_id", F.lit(None))
    term = tags.get("term", F.lit(None))
    return counts.select(
        time.cast("timestamp").alias("time"),
        F.lit(measurement).alias("measurement"),
        seed.cast("string").alias("seed_id"),
        term.cast("string").alias("term"),
        F.lit(field).alias("field"),
        value.cast("bigint").alias("value"),
    )


def with_day(points: DataFrame) -> DataFrame:
    """Add the UTC day of ``time``, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("time") / F.lit(86_400_000_000)).cast("int"))
    return points.withColumn("day", day)


def _one_file_a_day(points: DataFrame) -> DataFrame:
    """Points with their day, dealt so that a day is written by one task, a large one by several."""
    return with_day(points).hint("rebalance", "day")


def write_points(points: DataFrame, path: str) -> None:
    """Write points partitioned by day; days present in ``points`` are replaced."""
    finish_roll_up(points.sparkSession, path)
    _write_days(points, path)


def _write_days(points: DataFrame, path: str) -> None:
    (
        _one_file_a_day(points)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def append_points(points: DataFrame, path: str) -> None:
    finish_roll_up(points.sparkSession, path)
    _one_file_a_day(points).write.mode("append").partitionBy("day").parquet(path)


STORE_SCHEMA = T.StructType([*POINTS_SCHEMA.fields, T.StructField("day", T.DateType())])


def _store(spark: SparkSession, path: str) -> DataFrame | None:
    """The store with its ``day`` partition column; None when it does not exist yet."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Points of a store; an absent store reads as empty."""
    store = _store(spark, path)
    if store is None:
        return spark.createDataFrame([], POINTS_SCHEMA)
    return store.select(*POINT_COLUMNS)


def read_points_days(spark: SparkSession, path: str, days: list[date]) -> DataFrame:
    """Points of some UTC days of a store; only their folders are read."""
    store = _store(spark, path)
    if store is None or not days:
        return spark.createDataFrame([], POINTS_SCHEMA)
    return store.where(F.col("day").isin(days)).select(*POINT_COLUMNS)


def replace_days(points: DataFrame, path: str, days: list[date]) -> None:
    """Put ``points`` in the place of all that the store holds of ``days``.

    ``points`` must not read the store.  Days without new points end up empty.
    """
    spark = points.sparkSession
    write_points(points, path)
    filled = {r["day"] for r in with_day(points).select("day").distinct().collect()}
    stored = set(folder_names(spark, path))
    for day in sorted(set(days) - filled):
        if f"day={day}" in stored:
            spark.createDataFrame([], POINTS_SCHEMA).write.mode("overwrite").parquet(f"{path}/day={day}")


def _roll_up_dir(path: str) -> str:
    return path.rstrip("/") + "_rollup"


def finish_roll_up(spark: SparkSession, path: str) -> None:
    """Put merged days that a roll-up has written completely into the store.

    A run that stopped while it replaced days is finished by this; all that
    write to a store call it first.  Repeating it changes nothing.
    """
    merged = f"{_roll_up_dir(path)}/days"
    if path_exists(spark, f"{merged}/_SUCCESS") and any(n.startswith("day=") for n in folder_names(spark, merged)):
        _write_days(read_points(spark, merged), path)
        spark.createDataFrame([], STORE_SCHEMA).write.mode("overwrite").partitionBy("day").parquet(merged)


def _day_files(spark: SparkSession, path: str) -> dict[str, date]:
    """The files of a store and their days, from the listing that every read makes."""
    store = _store(spark, path)
    named = ((f, re.search(r"/day=(\d+-\d+-\d+)/", f)) for f in (store.inputFiles() if store is not None else []))
    return {f: date.fromisoformat(m[1]) for f, m in named if m}


def roll_up(spark: SparkSession, path: str, before: datetime) -> None:
    """Merge the points of each series before a full UTC hour into one point per hour, their sum.

    Later points stay as they are.  Days that have got no file since the last
    roll-up are not read again.  Merged days are written beside the store
    first and replace the old ones only when complete, so a run may stop at
    any time: the next write or roll-up finishes it.  Until then readers may
    miss a day.  One job may write to a store at a time.
    """
    finish_roll_up(spark, path)
    before = before if before.tzinfo else before.replace(tzinfo=timezone.utc)
    if before.timestamp() % 3600:
        raise ValueError("points are merged up to a full hour")
    last_day = (before - timedelta(microseconds=1)).astimezone(timezone.utc).date()
    known = f"{_roll_up_dir(path)}/known_files"
    seen = {r["value"] for r in spark.read.text(known).collect()} if path_exists(spark, f"{known}/_SUCCESS") else set()
    days = sorted({d for f, d in _day_files(spark, path).items() if d <= last_day and f not in seen})
    if not days:
        return
    points = read_points_days(spark, path, days)
    hour_us = F.lit(3_600_000_000)
    hour = F.timestamp_micros(F.floor(F.unix_micros("time") / hour_us).cast("bigint") * hour_us)
    old = points.where(F.col("time") < F.lit(before)).withColumn("time", hour)
    merged = old.groupBy(*IDENTITY).agg(F.sum("value").alias("value")).select(*POINT_COLUMNS)
    merged = merged.unionByName(points.where(F.col("time") >= F.lit(before)))
    _one_file_a_day(merged).write.mode("overwrite").partitionBy("day").parquet(f"{_roll_up_dir(path)}/days")
    finish_roll_up(spark, path)
    whole = [(f,) for f, d in _day_files(spark, path).items() if d < before.astimezone(timezone.utc).date()]
    spark.createDataFrame(whole, "value string").write.mode("overwrite").text(known)


def read_points_range(spark: SparkSession, path: str, now, lookback) -> DataFrame:
    """Points of a store with ``now - lookback <= time < now``.

    The range is also stated on the ``day`` partition column, so only the
    day folders that can hold such points are listed and read.
    """
    hi = now if now.tzinfo else now.replace(tzinfo=timezone.utc)
    lo = hi - lookback
    last_day = (hi - timedelta(microseconds=1)).astimezone(timezone.utc).date()
    first_day = lo.astimezone(timezone.utc).date()
    p = spark.read.schema(STORE_SCHEMA).parquet(path)
    return (
        p.where((F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day)))
        .where((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)))
        .select(*POINT_COLUMNS)
    )


def upsert_points(spark: SparkSession, points: DataFrame, path: str) -> None:
    """Merge ``points`` into the store: one row per identity with the largest value.

    Only the days present in ``points`` are read and rewritten: the days
    (a calendar-bounded list, not data-sized) are stated on the store's
    ``day`` partition column, so the scan lists and reads those folders
    only.  The merged days are checkpointed first, which cuts their lineage
    to the files about to be replaced.  Merging the same points again leaves
    the store unchanged.
    """
    ensure_checkpoint_dir(spark)
    days = [r["day"] for r in with_day(points).select("day").distinct().collect()]
    store = _store(spark, path)
    parts = [points.select(*POINT_COLUMNS)]
    if store is not None and days:
        on_days = F.col("day").isin([d for d in days if d is not None])
        if None in days:
            on_days = on_days | F.col("day").isNull()
        parts.append(store.where(on_days).select(*POINT_COLUMNS))
    current = parts[0] if len(parts) == 1 else parts[1].unionByName(parts[0])
    merged = (
        current.groupBy(*IDENTITY)
        .agg(F.max("value").alias("value"))
        .select(*POINT_COLUMNS)
        .checkpoint(eager=True)
    )
    write_points(merged, path)


def _escape(col: Column, chars: str) -> Column:
    return F.regexp_replace(col, "([" + "".join("\\" + c for c in chars) + "])", "\\\\$1")


def line_protocol(points: DataFrame, tag_names: dict[str, str] | None = None) -> DataFrame:
    """``line``: ``measurement[,tag=v...] field=<int>i <ns>`` for each point.

    Commas and spaces in the measurement and commas, spaces and equals signs
    in tag values are backslash-escaped; null or empty tags are omitted.
    """
    tag_names = tag_names or {"seed_id": "seedId", "term": "term"}
    parts = [_escape(F.col("measurement"), ", ")]
    for col, name in tag_names.items():
        v = F.col(col)
        parts.append(F.when(v.isNotNull() & (v != ""), F.concat(F.lit(f",{name}="), _escape(v, ", ="))))
    parts += [
        F.lit(" "),
        F.col("field"),
        F.lit("="),
        F.col("value").cast("string"),
        F.lit("i "),
        (F.unix_micros(F.col("time")) * F.lit(1000)).cast("string"),
    ]
    return points.select(F.concat_ws("", *parts).alias("line"))


def export_lines(points: DataFrame, path: str) -> None:
    """Write line-protocol text files, one line per point."""
    line_protocol(points).write.mode("errorifexists").text(path)
