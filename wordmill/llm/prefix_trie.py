"""The prefix trie of a table of conversations.

A node is a distinct beginning of conversations: their first d turns.  The
trie tells how much of the conversations' text a prefix cache would save and
where they part.

Conversations are dealt to shards of bounded size, those with one first turn
next to each other.  Within a shard every (position, turn) has a bitmap of the
conversations that hold it there; intersecting a node's bitmap with these
gives its children, and population counts give their sizes.  Nodes of
different shards are the same where the hashes of their turns agree.

Sums over subtrees need each node counted once, although many shards may hold
it.  The shard of a node's smallest conversation owns it; each shard adds up
what it owns below each of its nodes, and the shards' sums are added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.common import shared_copy, whole

#: Turns that one shard holds; a longer conversation is a shard of its own.
SHARD_TURNS = 1 << 18
ROOT = b""

_LOCAL = (
    "shard long, place int, last int, parent int, node binary, conv_id long, depth int, n_convs long, n_ends long, size long, ends array<long>"
)


class Trie(NamedTuple):
    """``nodes`` has one row per node; ``ends`` (node, conv_id) names each conversation's last node."""

    nodes: DataFrame
    ends: DataFrame


def shard_nodes(convs: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> list[tuple]:
    """The trie of one shard in depth-first order, as rows of ``_LOCAL`` without their shard.

    ``turns`` holds a hash and ``sizes`` a length for every turn of a conversation.
    Conversations are given in ascending order of their ids.
    """
    bitmaps: dict[tuple[int, bytes], int] = {}
    for c, own in enumerate(turns):
        for at, turn in enumerate(own):
            bitmaps[at, turn] = bitmaps.get((at, turn), 0) | 1 << c
    ended: dict[int, int] = {}
    for c, own in enumerate(turns):
        ended[len(own)] = ended.get(len(own), 0) | 1 << c
    rows: list[list] = []
    stack = [((1 << len(convs)) - 1, 0, ROOT, -1, 0)]
    while stack:
        members, depth, node, parent, size = stack.pop()
        place = len(rows)
        over = members & ended.get(depth, 0)
        ends, left = [], over
        while left:
            ends.append(convs[(left & -left).bit_length() - 1])
            left &= left - 1
        least = convs[(members & -members).bit_length() - 1]
        rows.append([place, place, parent, node, least, depth, members.bit_count(), len(ends), size, ends])
        left = members ^ over
        while left:
            c = (left & -left).bit_length() - 1
            turn = turns[c][depth]
            child = left & bitmaps[depth, turn]
            stack.append((child, depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest(), place, sizes[c][depth]))
            left ^= child
    for row in reversed(rows):  # the last place of a subtree is its last child's
        if row[2] >= 0:
            rows[row[2]][1] = max(rows[row[2]][1], row[1])
    return [tuple(r) for r in rows]


def _local_nodes(batches: Iterator[pd.DataFrame], shard_conversations: int) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in _LOCAL.split(", ")]
    held: list[tuple] = []

    def shard() -> pd.DataFrame:
        held.sort(key=lambda c: c[0])
        rows = shard_nodes(*(list(x) for x in zip(*held, strict=True)))
        first = held[0][0]  # conversations lie in one shard only, so its least id names it
        held.clear()
        return pd.DataFrame([(first, *r) for r in rows], columns=names)

    n_turns = 0
    for batch in batches:
        for conv, turns, sizes in zip(batch["conv_id"], batch["turns"], batch["sizes"], strict=True):
            if held and (len(held) == shard_conversations or n_turns + len(turns) > SHARD_TURNS):
                yield shard()
                n_turns = 0
            held.append((conv, list(turns), list(sizes)))
            n_turns += len(turns)
    if held:
        yield shard()


def _owned_sums(shard: pd.DataFrame) -> pd.DataFrame:
    """What a shard owns below each of its nodes: leaves, saved characters, children."""
    shard = shard.sort_values("place")
    last, parent = shard["last"].to_numpy(), shard["parent"].to_numpy()
    owned = (shard["conv_id"] == shard["first"]).to_numpy()
    leaf = owned & (shard["all_convs"] == shard["all_ends"]).to_numpy()
    saved = np.where(owned, (shard["all_convs"] - 1) * shard["size"], 0)

    def below(x: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(x, dtype=np.int64)))
        return total[last + 1] - total[:-1]

    above = np.where(owned & (parent >= 0), shard["first"].to_numpy()[parent], -1)
    return pd.DataFrame({
        "node": shard["node"], "first": shard["first"], "depth": shard["depth"], "all_convs": shard["all_convs"],
        "has_parent": owned & (parent >= 0), "above": above,
        "children": np.bincount(parent[owned & (parent >= 0)], minlength=len(shard)),
        "leaves": below(leaf), "saved": below(saved),
    })


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = 4096) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name more conversations, which have no
    turns and end at the root.  ``nodes`` has the columns node (a hash of the
    turns, empty for the root), conv_id (the smallest member), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves and
    saved_tokens: over the node's subtree, the characters of each node's last
    text times its members but one.

    Turns are ordered by number, null first; equal numbers by role, then by a
    hash of the text.  Repeated rows are turns of their own.  A null role or
    text is empty; rows without a conv_id are left out.  Other columns are
    ignored.  An empty table has no nodes, not even a root.  One shard's
    bitmaps have ``shard_conversations`` bits.
    """
    turn = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"), whole("role").alias("role"),
            F.unhex(F.md5(F.concat(F.char_length(whole("role")).cast("string"), F.lit(":"), whole("role"), whole("text")))).alias("hash"),
            F.char_length(whole("text")).cast("long").alias("size"),
        ).alias("t"),
    )
    if conversations is not None:
        named = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
        turn = turn.unionByName(named, allowMissingColumns=True)
    convs = turn.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    convs = convs.select("conv_id", F.col("t.hash").alias("turns"), F.col("t.size").alias("sizes")).withColumn("opening", F.get("turns", F.lit(0)))
    # ordered by first turn, then id: a very common first turn fills several shards
    convs = convs.repartitionByRange(parts, "opening", "conv_id").sortWithinPartitions("opening", "conv_id")
    tries = convs.select("conv_id", "turns", "sizes").mapInPandas(lambda batches: _local_nodes(batches, shard_conversations), _LOCAL)
    local = shared_copy(tries)

    whole_nodes = local.groupBy("node").agg(
        F.min("conv_id").alias("first"), F.sum("n_convs").alias("all_convs"), F.sum("n_ends").alias("all_ends")
    )
    known = local.drop("ends").join(whole_nodes, "node")
    sums = known.groupBy("shard").applyInPandas(
        _owned_sums,
        "node binary, first long, depth int, all_convs long, has_parent boolean, above long, children long, leaves long, saved long",
    )
    nodes = sums.groupBy("node").agg(
        F.first("first").alias("conv_id"),
        F.first("depth").cast("long").alias("depth"),
        F.max(F.when(F.col("has_parent"), F.col("above"))).alias("parent_conv_id"),
        F.first("all_convs").alias("n_convs"),
        F.sum("children").alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    return Trie(nodes, local.select("node", F.explode("ends").alias("conv_id")))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending ids of a node's ended conversations, comma-joined.

    Ids stream through the hash in order, so a node may have any number of them.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, group in batch.groupby("node", sort=False):
                text = ",".join(map(str, group["conv_id"].tolist())).encode()
                if own == node:
                    state.update(b"," + text)
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = own, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ends.repartition(parts, "node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInPandas(digests, "node binary, ends_sha256 string")
