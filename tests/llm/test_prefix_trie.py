"""The prefix trie against one built turn by turn from whole texts."""

import hashlib
import random

import pytest

from wordmill.llm.prefix_trie import conversation_trie, end_digests

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected(convs):
    """Rows by node from a dict of conversations, each a list of (role, text)."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ended = sorted(c for c in own if len(convs[c]) == len(node))
        rows.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest() if ended else None,
        ))
    return sorted(rows, key=repr)


def found(trie):
    nodes = trie.nodes.join(end_digests(trie.ends), "node", "left")
    return sorted(map(tuple, nodes.drop("node").collect()), key=repr)


@pytest.mark.parametrize("shard", [4096, 3])
def test_equals_trie_of_whole_texts(spark, shard):
    draw = random.Random(5)
    # made-up turns; a third of the conversations are copies, most share their first turn
    convs = {c: [("user", "hello")] * (c % 5 > 0) + [(draw.choice("ab"), draw.choice(["", "x", "yes"])) for _ in range(draw.randrange(6))] for c in range(90)}
    convs |= {c: [("user", "hello"), ("assistant", "same")] for c in range(200, 245)}
    convs[300] = [("user", "long")] * 400
    rows = [(c, i, r, t or None, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert found(conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, shard)) == expected(convs)


def test_order_nulls_and_repeated_rows(spark):
    rows = [(1, 2, "b", "second", ""), (1, None, None, None, ""), (1, 2, "b", "second", ""), (None, 1, "a", "no conversation", "")]
    got = found(conversation_trie(spark.createDataFrame(rows, SCHEMA)))
    assert got == expected({1: [("", ""), ("b", "second"), ("b", "second")]})


def test_empty_table(spark):
    trie = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and end_digests(trie.ends).count() == 0
