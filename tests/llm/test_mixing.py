import math
from collections import defaultdict

import pytest

from wordmill.llm import mixing


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Shares the budget by weight again and again until no source is above its most."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, full = share * sum(sizes.values()), {}
    while True:
        rest = budget - sum(full.values())
        free = [s for s in names if s not in full]
        part = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if part[s] > most * sizes[s]}
        if not over:
            return full | part
        full |= over


SIZES = {"b": [5, 900, 40, 0], "a": [10] * 30, "é": [7, 7], None: [300, 1], "Z": [0], "c": [2000] + [1] * 50}


@pytest.fixture
def mixed_docs(docs):
    rows = [(s, n) for s, sizes in SIZES.items() for n in sizes]
    return docs([(i, "w " * n if n else None, s) for i, (s, n) in enumerate(rows)])


def test_each_source_gives_its_target(mixed_docs):
    want = plain_targets({s: sum(n) for s, n in SIZES.items()})
    taken = defaultdict(int)
    rows = mixing.fair_order(mixed_docs).collect()
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sum(SIZES[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert len(rows) == mixed_docs.count()
    assert dict(taken) == {s: math.floor(t + 1e-9) for s, t in want.items()}
    again = {r.doc_id: r.taken for r in mixing.fair_order(mixed_docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_stream_follows_finish_times_and_holds_what_is_taken(mixed_docs):
    stream = mixing.mix_sources(mixed_docs.withColumnRenamed("doc_id", "turn_id"), doc_id="turn_id").collect()
    assert [r.finish for r in stream] == sorted(r.finish for r in stream)
    taken = defaultdict(int)
    for r in stream:
        taken[r.turn_id] += r.taken_words
    order = mixing.fair_order(mixed_docs).collect()
    assert taken == {r.doc_id: r.taken for r in order if r.taken}


def test_empty_and_wordless_tables(docs):
    assert mixing.fair_order(docs([])).count() == 0
    assert [r.taken for r in mixing.fair_order(docs([(1, None, "a"), (1, "", None)])).collect()] == [0, 0]


def test_stream_tells_texts_of_one_id_apart(docs):
    table = docs([(1, "w " * 10, "a"), (1, "w " * 30, "a"), (None, "w " * 5, "a"), (2, "w " * 7, None)])
    size = {len(r.text) // 2 for r in table.collect()}
    stream = mixing.mix_sources(table, budget_share=2.0).collect()
    assert {len(r.text) // 2 for r in stream} == size
    assert sorted(r.taken_words for r in stream) == sorted([*size, *size])
    assert all(r.taken_words == len(r.text) // 2 for r in stream)
