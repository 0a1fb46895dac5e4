import itertools
import random

import numpy as np
import pytest
import xxhash

from wordmill.llm import simhash
from wordmill.operators.components import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    part = {n: n for n in nodes}

    def root(n):
        while part[n] != n:
            n = part[n]
        return n

    for a, b in linked:
        x, y = sorted((root(a), root(b)))
        part[y] = x
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n ", "One", "ONE two", "a b c", "a b c d É É é", "x " * 500, "Straße\x85über alles"])
def test_fingerprint_is_the_bit_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_some_mask_leaves_out_any_three_positions():
    masks = [m % (1 << 64) for m in simhash.covering_masks(3, seed=0)]
    for trio in itertools.combinations(range(64), 3):
        bits = sum(1 << b for b in trio)
        assert any(m & bits == 0 for m in masks)


@pytest.mark.parametrize("group_limit", [2, 2048])
def test_links_connect_what_all_pairs_connect(spark, group_limit):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    for base in list(values)[:12]:  # chains and dense groups around some of them
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                base ^= 1 << bit
            values.add(base)
    values = sorted(np.array(list(values), dtype=np.uint64).view(np.int64).tolist())
    close = [(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    prints = spark.createDataFrame([(v, v) for v in values], "fp long, doc long")
    found = [(r.a, r.b) for r in simhash.fingerprint_links(prints, 3, group_limit).collect()]
    assert set(map(frozenset, found)) <= set(map(frozenset, close))
    assert plain_components(values, found) == plain_components(values, close)


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert found == plain_components({n for e in real for n in e}, real)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_one_document_of_each_group_stays(spark, docs):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.replace("word7 ", "WORD7 ")), (9, "quite another text " * 30), (4, None), (8, ""), (None, text), (3, "short")]
    table = docs(rows).withColumnRenamed("source", "component_id")
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(table).collect()}
    assert found[5, simhash.fingerprint(text)] == 3 and found[8, 0] == 4 and found[None, simhash.fingerprint(text)] is None
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 3, 4, 9]
    assert simhash.near_duplicates(docs([])).count() == 0


def test_repeated_rows_and_ids_leave_one_row_of_each_group(docs):
    text, other = " ".join(f"word{i}" for i in range(400)), "quite another text " * 30
    kept = simhash.drop_near_duplicates(docs([(1, text), (1, text), (2, other), (2, text), (3, text), (4, "alone"), (None, text)]))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, text), (1, text), (2, other), (4, "alone")]
