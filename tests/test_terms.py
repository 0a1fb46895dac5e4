import collections
import math

import pytest
from pyspark.sql import functions as F
from wordmill.operators.similarity import bag_cosine_join


def test_similarity_join_matches_all_pairs(spark):
    import random

    rnd = random.Random(7)
    vocab = [f"t{i}" for i in range(12)]
    bags = {}
    for d in range(60):
        c = collections.Counter(rnd.choices(vocab[: rnd.randint(2, 12)], k=rnd.randint(1, 15)))
        bags[d] = c
    bags[60] = collections.Counter(bags[3])  # an exact copy
    rows = [(d, t, n) for d, c in bags.items() for t, n in c.items()]
    tf = spark.createDataFrame(rows, "doc long, term string, tf long")
    for threshold in (0.5, 0.9, 1.0):
        got = {(r.a, r.b): r.cosine for r in bag_cosine_join(tf, "doc", "term", threshold).collect()}
        exp = {}
        for a in bags:
            for b in bags:
                if a < b:
                    dot = sum(v * bags[b][t] for t, v in bags[a].items())
                    c = dot / math.sqrt(sum(v * v for v in bags[a].values()) * sum(v * v for v in bags[b].values()))
                    if c >= threshold:
                        exp[(a, b)] = c
        assert set(got) == set(exp)
        assert all(abs(got[k] - exp[k]) < 1e-12 for k in exp)
        assert got.get((3, 60)) == 1.0
    with pytest.raises(ValueError):
        bag_cosine_join(tf, "doc", "term", 0.0)


def test_similarity_join_with_large_groups_of_copies(spark):
    import random

    rnd = random.Random(11)
    vocab = [f"t{i}" for i in range(8)]
    base = {d: collections.Counter(rnd.choices(vocab, k=rnd.randint(3, 12))) for d in range(20)}
    bags = dict(base)
    # many copies of a few pages, under keys both below and above the original's
    for d, src in zip(range(100, 160), [0] * 30 + [5] * 20 + [7] * 10):
        bags[d] = collections.Counter(base[src])
    bags[200] = collections.Counter({t: 2 * n for t, n in base[0].items()})  # proportional, not a copy
    bags[201] = collections.Counter({"solo": 1})
    rows = [(d, t, n) for d, c in bags.items() for t, n in c.items()]
    tf = spark.createDataFrame(rows, "doc long, term string, tf long")
    norm = {d: math.sqrt(sum(v * v for v in c.values())) for d, c in bags.items()}
    for threshold in (0.8, 0.95):
        got = {(r.a, r.b): r.cosine for r in bag_cosine_join(tf, "doc", "term", threshold).collect()}
        exp = {}
        for a in bags:
            for b in bags:
                if a < b:
                    c = sum(v * bags[b][t] for t, v in bags[a].items()) / (norm[a] * norm[b])
                    if c >= threshold - 1e-12:
                        exp[(a, b)] = c
        assert set(got) == set(exp)
        assert all(abs(got[k] - exp[k]) < 1e-12 for k in exp)
        assert got[(100, 129)] == 1.0 and got[(0, 100)] == 1.0 and (0, 200) in got


def test_similarity_join_tells_apart_bags_whose_terms_hold_separators(spark):
    # made-up terms: joined as plain "term:count" text, both bags would read "a:1,b:1"
    rows = [(1, "a:1,b", 1), (2, "a", 1), (2, "b", 1), (3, "a", 1), (3, "b", 1)]
    tf = spark.createDataFrame(rows, "doc long, term string, tf long")
    got = {(r.a, r.b): r.cosine for r in bag_cosine_join(tf, "doc", "term", 0.5).collect()}
    assert got == {(2, 3): 1.0}
