"""Pages that tell the same story, against a comparison of all pairs."""

import collections

import brute
from wordmill.operators.similarity import bag_groups


def _root(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def _groups(bags):
    parent = {d: d for d in bags}
    square = {d: sum(n * n for n in b.values()) for d, b in bags.items()}
    for a in bags:
        for b in bags:
            dot = sum(n * bags[b].get(t, 0) for t, n in bags[a].items()) if a < b else 0
            if dot and 100 * dot * dot >= 81 * square[a] * square[b]:
                x, y = sorted((_root(parent, a), _root(parent, b)))
                parent[y] = x
    return {d: _root(parent, d) for d in bags}


def test_chains_copies_and_the_exact_limit(spark):
    # 1 and 2 have a cosine of exactly 0.9
    bags = {1: {"a": 10}, 2: {"a": 9, "b": 3, "c": 3, "d": 1}, 3: {"b": 1}, 4: {"b": 7}, 5: {"a": 9, "e": 4, "f": 2}, 6: {"e": 1, "f": 1}}
    bags |= {n: {"copy": 2, "x": 1} for n in range(10, 40)}
    tf = spark.createDataFrame([(d, t, n) for d, b in bags.items() for t, n in b.items()], "doc long, term string, tf long")
    assert {r.doc: r.group for r in bag_groups(tf, "doc", "term").collect()} == _groups(bags)
    assert bag_groups(tf.limit(0), "doc", "term").count() == 0
