"""Vector expressions over ``array<float|double>`` columns.

Norms, dot products and distances are computed in doubles with Spark's
higher-order array functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(v: Column) -> Column:
    return v.cast("array<double>")


def norm(v: Column) -> Column:
    """Euclidean length, sqrt(sum x^2); an empty vector has length 0."""
    return F.sqrt(F.aggregate(as_doubles(v), F.lit(0.0), lambda acc, x: acc + x * x))


def same_length(a: Column, b: Column, message: str = "vectors of unequal length") -> Column:
    """True when sizes match; otherwise the job fails."""
    return F.when(F.size(a) == F.size(b), F.lit(True)).otherwise(F.raise_error(F.lit(message)))


def dot(a: Column, b: Column) -> Column:
    """sum(x*y) in doubles; unequal lengths raise."""
    prods = F.zip_with(as_doubles(a), as_doubles(b), lambda x, y: x * y)
    total = F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(same_length(a, b), total)


def squared_distance(a: Column, b: Column) -> Column:
    diffs = F.zip_with(as_doubles(a), as_doubles(b), lambda x, y: (x - y) * (x - y))
    total = F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(same_length(a, b), total)


def euclidean(a: Column, b: Column) -> Column:
    return F.sqrt(squared_distance(a, b))


def cosine_from(dot_col: Column, norm_a: Column, norm_b: Column) -> Column:
    """dot / (|a| |b|), null when either norm is zero."""
    return F.when((norm_a != 0) & (norm_b != 0), dot_col / (norm_a * norm_b))


def scale(v: Column, factor: Column) -> Column:
    return F.transform(as_doubles(v), lambda x: x * factor)
