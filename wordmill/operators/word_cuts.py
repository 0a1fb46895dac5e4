"""Cutting run-together words into the dictionary morphs they consist of.

Tagging takes the longest morph at the start of a word and leaves the rest as
one piece, which is enough for spaced text.  Unspaced text needs the whole word
explained: of all ways to cut it, the one that leaves the fewest characters
outside the dictionary, in the fewest pieces, with longer pieces first.

Every distinct word is cut once.  Its substrings meet the dictionary in a join,
so the dictionary may have any size; only the choice among the morphs found in
one word runs in Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.operators.tagging import UNKNOWN_TAG

CUT_TYPE = T.StructType([T.StructField(c, T.ArrayType(T.StringType())) for c in ("pieces", "tags")])


def best_cut(word: str, morphs: list[tuple[int, int, str]]) -> tuple[list[str], list[str]]:
    """Pieces and tags of ``word``, given the (start, length, tag) of every morph in it."""
    n = len(word)
    starting: list[list[tuple[int, str]]] = [[] for _ in range(n)]
    for start, length, tag in morphs:
        starting[start].append((length, tag))
    # from each place on: characters outside morphs, pieces, minus the length of the first piece, its tag
    cut: list[tuple[int, int, int, str]] = [(0, 0, 0, "")] * (n + 1)
    gap = (0, 0, 0)  # the same where a piece outside the dictionary is already open; a length of 0 ends it
    for i in range(n - 1, -1, -1):
        ways = [(cut[i + k][0], cut[i + k][1] + 1, -k, tag) for k, tag in starting[i]]
        cut[i] = min([*ways, (gap[0] + 1, gap[1] + 1, gap[2] - 1, UNKNOWN_TAG)])
        gap = min((*cut[i][:2], 0), (gap[0] + 1, gap[1], gap[2] - 1))
    pieces, tags, i = [], [], 0
    while i < n:
        pieces.append(word[i : i - cut[i][2]])
        tags.append(cut[i][3])
        i -= cut[i][2]
    return pieces, tags


@F.pandas_udf(CUT_TYPE)
def _cut(words: pd.Series, starts: pd.Series, lengths: pd.Series, tags: pd.Series) -> pd.DataFrame:
    cuts = [best_cut(w, list(zip(*found, strict=True))) for w, *found in zip(words, starts, lengths, tags, strict=True)]
    return pd.DataFrame(cuts, columns=["pieces", "tags"])


def cut_words(words: DataFrame, dictionary: DataFrame, max_morph_len: int) -> DataFrame:
    """Add ``pieces`` and ``tags`` to a table of distinct words (``word`` and other columns).

    ``dictionary`` is ``(morph, pos)``, one row per morph, none longer than ``max_morph_len``.
    Pass a stored or checkpointed table: two branches read it.
    """
    starts = words.select("word", F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("start"))
    longest = F.least(F.char_length("word") - F.col("start"), F.lit(max(1, max_morph_len)))
    parts = starts.select("word", "start", F.explode(F.sequence(F.lit(1), longest)).alias("length"))
    parts = parts.withColumn("morph", F.expr("substring(word, start + 1, length)"))
    found = parts.join(dictionary.select("morph", "pos"), "morph").groupBy("word").agg(F.collect_list(F.struct("start", "length", "pos")).alias("m"))
    found = found.select("word", *[F.col(f"m.{c}").alias(f"_{c}") for c in ("start", "length", "pos")])
    none = {"start": "array<int>", "length": "array<int>", "pos": "array<string>"}
    args = [F.coalesce(f"_{c}", F.array().cast(t)) for c, t in none.items()]
    cut = words.join(found, "word", "left").withColumn("_cut", _cut("word", *args))
    return cut.select(*words.columns, "_cut.pieces", "_cut.tags")
