"""Hard negatives against a search over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordmill.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string"


def expected(rows, is_anchor, positives, negatives):
    """Every anchor against every row, in whole numbers."""
    ok = [
        (i, lab, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, lab, v, *_ in rows
        if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    anchors = {}
    for i, lab, v in sorted(ok):
        if is_anchor(i):
            anchors.setdefault(i, (lab, v))
    for a, (lab, v) in anchors.items():
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m == lab) for i, m, w in ok if i != a)
        for p, pid, _ in [s for s in scored if s[2]][:positives]:
            fits = [(i, -s) for s, i, same in scored if not same and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(a, pid, k + 1, i, -p, s) for k, (i, s) in enumerate(fits[:negatives])]
    return sorted(out)


def found(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with copies, ties, gaps and a vector that very many rows share."""
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(6, 8))
    data = [(i, int(rng.integers(3)), (middles[i % 6] + 0.4 * rng.normal(size=8)).tolist(), "x") for i in range(400)]
    data += [(1000 + i, i % 2, [0.5] * 8, "copy") for i in range(200)]
    data += [(2000, None, [1.0] * 8, ""), (2010, 1, None, ""), (2020, 1, [float("nan")] * 8, ""), (2030, 2, [None] * 8, ""), (2040, 0, [float("inf")] * 8, "")]
    return [*data, (2050, 1, [1.0, 0.5], "short"), (2060, 2, [], "empty"), data[10], data[10]]


@pytest.mark.parametrize("limit", [64 << 20, 20_000])
def test_equals_search_over_all_rows(spark, rows, limit):
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, sample_rows=60, half_cells=8, byte_limit=limit)
    assert found(got) == expected(rows, lambda i: i % 10 == 0, 5, 10)


def test_other_counts_and_few_rows(spark, rows):
    few = rows[:12]
    df = spark.createDataFrame(few, SCHEMA)
    got = hard_negatives(df, F.col("vec_id") < 4, positives=2, negatives=3)
    assert found(got) == expected(few, lambda i: i < 4, 2, 3)


def test_tables_without_usable_rows(spark):
    for rows in ([], [(1, None, [1.0], "")], [(1, 1, [], "")]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") > 0).count() == 0
