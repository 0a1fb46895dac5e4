"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.operators.tagging import noun_tokens, tag_pages
from wordmill.sources.tables import read_table


def crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "morph_lexicon")


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_dictionary")


def page_tokens(
    spark: SparkSession,
    data_dir: str,
    pages: DataFrame | None = None,
    text_col: str = "page_text",
    with_user: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Tagged tokens of the crawl table (or of ``pages``)."""
    pages = crawl(spark, data_dir) if pages is None else pages
    user = user_dictionary(spark, data_dir) if with_user else None
    return tag_pages(pages, lexicon(spark, data_dir), user, text_col=text_col, carry=carry)


def page_noun_tokens(spark, data_dir, pages=None, text_col="page_text", with_user=False, carry=()):
    return noun_tokens(page_tokens(spark, data_dir, pages, text_col, with_user, carry))
