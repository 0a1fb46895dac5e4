"""Word counts over a stream of text lines.

Words are split at single spaces (empty words dropped).  Every micro-batch
keeps its own counts, and reading adds them up: late lines still count, and
however long the stream runs, no count is held in its state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wordmill.operators.parallel import dealt_for_grouping
from wordmill.session import path_exists
from wordmill.streaming.batches import run_in_batches
from wordmill.streaming.term_points import bucket_time


def count_words(lines: DataFrame, keys: list[str], path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Count the words of ``lines`` (``value``) per combination of the ``keys`` columns.

    ``trigger`` options as in :func:`wordmill.streaming.batches.run_in_batches`.
    """

    def partial(batch: DataFrame) -> DataFrame:
        split = F.split("value", " ", -1)
        size = batch.agg(F.sum(F.size(split))).first()[0] or 0
        words = batch.select(*keys, F.explode(split).alias("word")).where(F.col("word") != "")
        return dealt_for_grouping(words, [*keys, "word"], size).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))

    return run_in_batches(lines, partial, path, checkpoint, **trigger)


def summed_counts(spark: SparkSession, path: str, keys: str) -> DataFrame:
    """All batches' counts added up: the ``keys`` (a schema string), word and count."""
    schema = T.StructType.fromDDL(f"{keys}, word string, count long")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    names = schema.names[:-1]
    stored = spark.read.schema(schema).parquet(path)
    return dealt_for_grouping(stored, names, stored.count()).groupBy(*names).agg(F.sum("count").alias("count"))


def run_word_count(
    lines: DataFrame, out_path: str, checkpoint: str, every: timedelta = timedelta(seconds=10), ts_col: str = "ts", **trigger
) -> StreamingQuery:
    """Count words per epoch-aligned window of the lines' time stamps."""
    start = bucket_time(F.col(ts_col), every)
    stamped = lines.select(start.alias("window_start"), (start + F.lit(every)).alias("window_end"), "value")
    return count_words(stamped, ["window_start", "window_end"], out_path, checkpoint, **trigger)


def window_counts(spark: SparkSession, path: str) -> DataFrame:
    """(window_start, window_end, word, count) of :func:`run_word_count`."""
    return summed_counts(spark, path, "window_start timestamp, window_end timestamp")
