"""Text column functions: splitting, stop words, packing, abbreviation.

All but ``word_spans`` are built-in Spark expressions, so they stay inside
whole-stage code generation.  ``word_spans`` needs Unicode NFKC
normalisation, which Spark SQL lacks; it is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

_WORD = regex.compile(r"[\p{L}\p{N}]+")

WORD_SPAN = T.StructType(
    [
        T.StructField("word", T.StringType(), False),
        T.StructField("begin", T.IntegerType(), False),
        T.StructField("end", T.IntegerType(), False),
    ]
)


def _spans(text):
    if text is None or text == "":
        return []
    norm = unicodedata.normalize("NFKC", text)
    return [(m.group(), m.start(), m.end()) for m in _WORD.finditer(norm)]


# Words take some fifty times the memory of their text while they pass to Spark.
CHARACTERS_AT_ONCE = 1 << 18


def _word_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        part = np.cumsum([len(text or "") for text in texts]) // CHARACTERS_AT_ONCE
        for _, some in texts.groupby(part):
            yield some.map(_spans)


# Marked non-deterministic only so the optimiser never duplicates the call
# when it collapses projections; the result is a pure function of the text.
word_spans = F.pandas_udf(_word_spans, T.ArrayType(WORD_SPAN)).asNondeterministic()
word_spans.__doc__ = """NFKC-normalise each text and list its words with code-point offsets.

A word is a maximal run of Unicode letters and digits; ``end`` is
exclusive.  Null and empty texts give an empty array.
"""


def java_split(text: Column, separator: str) -> Column:
    """Split like Java's ``String.split``: trailing empty strings are dropped.

    A text without any separator is returned whole (so ``''`` gives
    ``['']``), a text made only of separators gives ``[]``, and null gives
    ``[]``.
    """
    parts = F.split(text, separator, -1)
    # 1-based position, counted from the end, of the last non-empty element
    last = F.array_position(F.reverse(F.transform(parts, lambda x: x != F.lit(""))), True)
    trimmed = F.when(last == 0, F.array().cast("array<string>")).otherwise(
        F.slice(parts, 1, F.size(parts) - last + 1)
    )
    return (
        F.when(text.isNull(), F.array().cast("array<string>"))
        .when(F.size(parts) == 1, parts)
        .otherwise(trimmed)
    )


def tokenize_lower(text: Column) -> Column:
    """Lower-case and split at every single white-space character."""
    return java_split(F.lower(text), WHITESPACE_CLASS)


def tokenize_spaces(text: Column) -> Column:
    """Split at each U+0020 space, keeping case."""
    return java_split(text, " ")


def pack_terms(terms: Column, sep: str = "|") -> Column:
    """Join a term array into one delimited string ('' for an empty array)."""
    return F.coalesce(F.array_join(terms, sep), F.lit(""))


def abbreviate(text: Column, max_len: int = 30) -> Column:
    """Texts longer than ``max_len`` code points become ``length:<n>``."""
    n = F.char_length(text)
    return F.when(n > max_len, F.concat(F.lit("length:"), n.cast("string"))).otherwise(text)


def trim_space(text: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def squeeze_space(text: Column) -> Column:
    """Strip, then turn each internal white-space run into a single space."""
    return F.regexp_replace(trim_space(text), r"(?U)\s+", " ")
