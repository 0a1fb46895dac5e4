"""What the corpus operators share: words, table reads, spreading of work, checkpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.session import ensure_checkpoint_dir
from wordmill.sources.tables import read_table

#: The six ASCII blanks; a word is a longest run of anything else.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def whole(text: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str) -> Column:
    """Number of words in a text column; null has none."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def shared_copy(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later steps read the copy, so losing an executor costs a re-read, not a
    recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
