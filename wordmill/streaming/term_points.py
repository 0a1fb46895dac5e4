"""Streaming noun counts written as time-bucketed term points.

Each micro-batch is tagged, counted per (bucket, feed, noun) and written
under its own batch and day, see :mod:`wordmill.streaming.batches`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.operators.crawl import is_success
from wordmill.operators.tagging import noun_tokens, tag_pages
from wordmill.session import path_exists
from wordmill.sources.points import counts_to_points, with_day
from wordmill.sources.schemas import POINTS_SCHEMA
from wordmill.streaming.batches import run_in_batches


def bucket_time(ts: F.Column, bucket: timedelta) -> F.Column:
    us = int(bucket / timedelta(microseconds=1))
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(us)).cast("bigint") * F.lit(us))


def stream_term_points(
    pages: DataFrame,
    lexicon: DataFrame,
    user_dictionary: DataFrame | None,
    points_path: str,
    checkpoint: str,
    seed_no: int | None = 9,
    after: int = 0,
    bucket: timedelta = timedelta(seconds=10),
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Count the nouns of a feed's new successful pages, or of all feeds' (``seed_no`` None)."""
    taken = pages.where(
        (F.lit(True) if seed_no is None else F.col("seed_no") == seed_no)
        & is_success()
        & (F.col("crawl_no") > after)
        & F.col("reg_date").isNotNull()
    ).select("crawl_no", "seed_no", "page_text", bucket_time(F.col("reg_date"), bucket).alias("btime"))

    def points(batch: DataFrame) -> DataFrame:
        # micro-batches are small: re-reading them beats leaving a checkpoint per batch
        toks = noun_tokens(
            tag_pages(batch, lexicon, user_dictionary, carry=("seed_no", "btime"), materialize=False)
        )
        counts = toks.groupBy("btime", "seed_no", "morph").agg(F.count(F.lit(1)).alias("n"))
        tags = {"seed_id": F.col("seed_no").cast("string"), "term": F.col("morph")}
        return with_day(counts_to_points(counts, F.col("btime"), "term_tf", tags, "tf", F.col("n")))

    return run_in_batches(taken, points, points_path, checkpoint, ("day",), available_now, interval)


def streamed_points(spark: SparkSession, points_path: str) -> DataFrame:
    """The points of all batches; several of them may have one time and term, and add up."""
    if not path_exists(spark, points_path):
        return spark.createDataFrame([], POINTS_SCHEMA)
    return spark.read.schema(POINTS_SCHEMA).parquet(points_path)


def summed_term_points(spark: SparkSession, points_path: str) -> DataFrame:
    """``(time, seed_id, term, tf)``: partial rows of all batches added up; none if no page had a noun yet."""
    return streamed_points(spark, points_path).groupBy("time", "seed_id", "term").agg(F.sum("value").cast("bigint").alias("tf"))
