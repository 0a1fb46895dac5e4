"""Token totals for every context length from one exact histogram of document lengths.

Documents are encoded once and aggregated by length.  Sums over the lengths
from each one upwards then answer, for any context limit: how many
documents are longer, how many tokens a corpus truncated there keeps, and
where the quantiles lie.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.llm.common import documents, shared_copy

#: How text is split before byte pairs are merged: contractions, letters, digits, other signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of blanks (Unicode's White_Space) that the pattern can't take, as it keeps every place it may have to go back to.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: A vocabulary file is sent to every executor, so it may not be larger than this.
VOCABULARY_BYTES = 64 << 20
#: Lengths per slice of the histogram when sums run over it.
SLICE = 4096


def count_tokens(coder: tiktoken.Encoding, text: str | None) -> int:
    """Tokens of a text.  The split keeps a run of blanks in one piece, but for the last one before a word; long runs are encoded by themselves."""
    n, at = 0, 0
    for blanks in LONG_BLANKS.finditer(text or ""):
        end = blanks.end() if blanks.end() == len(text) else blanks.end() - 1
        n += len(coder.encode_ordinary(text[at : blanks.start()])) + len(coder._encode_single_piece(text[blanks.start() : end]))
        at = end
    return n + len(coder.encode_ordinary(text[at:])) if text else 0


def encoded_length(text: Column, spark: SparkSession, vocabulary: str) -> Column:
    """Tokens of each whole text under a byte-pair rank file; null and empty texts have none."""
    if os.path.getsize(vocabulary) > VOCABULARY_BYTES:
        raise ValueError(f"{vocabulary} is larger than {VOCABULARY_BYTES} bytes")
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = (line.split() for line in ranks.value.splitlines() if line)
        coder = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
        )
        for texts in batches:
            yield pd.Series([count_tokens(coder, t) for t in texts], dtype="int64")

    return lengths(text)


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Rows (n_tokens, n_docs): documents of each exact length; null lengths count as 0."""
    return lengths.groupBy(F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")).agg(F.count("*").alias("n_docs"))


def context_table(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length means for the corpus.

    Per length: n_docs of exactly that length, docs_over (longer ones),
    share_within (documents that fit, so the length is that quantile),
    tokens_within (of documents that fit), tokens_kept (all documents
    truncated to the limit) and tokens_cut.  For a limit between two lengths,
    take the row of the next shorter one and add docs_over tokens for each
    step above it.
    """
    sliced = histogram.withColumn("slice", F.floor(F.col("n_tokens") / SLICE)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    above = Window.orderBy(F.col("slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    slices = sliced.groupBy("slice").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    slices = slices.select(
        "slice",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("slices_docs"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("slices_tokens"),
        F.sum("d").over(everything).alias("all_docs"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("slice").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.withColumns(
        {"d": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)), "t": F.coalesce(F.sum("tokens").over(longer), F.lit(0))}
    ).join(slices, "slice")
    over, over_tokens = F.col("d") + F.col("slices_docs"), F.col("t") + F.col("slices_tokens")
    kept = F.col("all_tokens") - over_tokens + over * F.col("n_tokens")
    return sums.select(
        "n_tokens",
        "n_docs",
        over.alias("docs_over"),
        (1 - over / F.col("all_docs")).alias("share_within"),
        (F.col("all_tokens") - over_tokens).alias("tokens_within"),
        kept.alias("tokens_kept"),
        (F.col("all_tokens") - kept).alias("tokens_cut"),
    )


def context_budget(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Exact token totals of the documents for every context limit.

    ``vocabulary`` is a byte-pair rank file; by default byte_bpe_50k.tiktoken
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lengths = documents(spark, data_dir).select(encoded_length(F.col("text"), spark, vocabulary).alias("n_tokens"))
    return context_table(shared_copy(length_histogram(lengths)))
