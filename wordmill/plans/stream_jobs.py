"""Streaming jobs run to completion over what is available (``availableNow``)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wordmill.plans.common import lexicon, user_dictionary
from wordmill.session import work_dir
from wordmill.sources.schemas import CRAWL_SCHEMA
from wordmill.streaming.ingest import land_new_pages
from wordmill.operators.timeseries import top_terms_by_window
from wordmill.streaming.sources import line_stream, table_stream
from wordmill.streaming.term_points import stream_term_points, streamed_points, summed_term_points
from wordmill.streaming.word_count import count_words, summed_counts


def ingest_new_pages(
    spark: SparkSession,
    data_dir: str,
    seed_no: int = 9,
    after: int = 0,
    landing_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Land a feed's new successful pages.

    Progress is kept beside the landing folder unless ``checkpoint`` names
    another place, so a rerun with the same folder lands only what is new.
    """
    landing = (landing_path or f"{work_dir(spark, 'ingest')}/landing").rstrip("/")
    q = land_new_pages(
        table_stream(spark, data_dir, "crawl_pages", CRAWL_SCHEMA),
        landing,
        checkpoint or f"{landing}_progress",
        seed_no,
        after,
    )
    q.awaitTermination()
    return spark.read.schema(CRAWL_SCHEMA).parquet(landing)


def stream_feed_term_points(
    spark: SparkSession,
    data_dir: str,
    seed_no: int = 9,
    after: int = 0,
    bucket: timedelta = timedelta(seconds=10),
    points_path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a feed's new pages into time-bucketed noun points, then sum them.

    Progress is kept beside the points unless ``checkpoint`` names another
    place, so a rerun over the same points counts each page once.
    """
    path = (points_path or f"{work_dir(spark, 'stream_points')}/points").rstrip("/")
    q = stream_term_points(
        table_stream(spark, data_dir, "crawl_pages", CRAWL_SCHEMA, max_files_per_trigger),
        lexicon(spark, data_dir),
        user_dictionary(spark, data_dir),
        path,
        checkpoint or f"{path}_progress",
        seed_no,
        after,
        bucket,
    )
    q.awaitTermination()
    return summed_term_points(spark, path)


def streamed_term_trends(
    spark: SparkSession,
    data_dir: str,
    every: timedelta = timedelta(hours=3),
    n: int = 10,
    points_path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The n top terms of every window, from a points store that new pages of all feeds keep filling.

    Each run first adds the pages that are new since the last one over the same
    points, then answers from the store alone.  Pages are stored in buckets of
    ten minutes, or of a whole window where that is no multiple of them.
    """
    path = (points_path or f"{work_dir(spark, 'term_trends')}/points").rstrip("/")
    ten = timedelta(minutes=10)
    q = stream_term_points(
        table_stream(spark, data_dir, "crawl_pages", CRAWL_SCHEMA, max_files_per_trigger),
        lexicon(spark, data_dir),
        user_dictionary(spark, data_dir),
        path,
        checkpoint or f"{path}_progress",
        seed_no=None,
        bucket=every if every % ten else ten,
    )
    q.awaitTermination()
    return top_terms_by_window(streamed_points(spark, path), every, n)


def text_folder_word_counts(
    spark: SparkSession,
    folder: str,
    counts_path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Words of the text files below ``folder``, counted per feed: ``(seed_no, word, count)``.

    Each feed has its own folder ``seed_no=<id>``.  A run counts the files that
    are new since the last one over the same counts; files must appear whole,
    so write them elsewhere and move them in.
    """
    path = (counts_path or f"{work_dir(spark, 'folder_words')}/counts").rstrip("/")
    files = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    lines = line_stream(spark, "text", "value string, seed_no long", path=folder, **files)
    count_words(lines, ["seed_no"], path, checkpoint or f"{path}_progress").awaitTermination()
    return summed_counts(spark, path, "seed_no long")
