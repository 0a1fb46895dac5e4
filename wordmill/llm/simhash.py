"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A document's 64-bit fingerprint has a bit set where more than half of the
hashes of its word shingles have it set.  Documents are linked when their
fingerprints differ in at most ``radius`` bits.

Links are found without comparing all pairs: the 64 bit positions get
random vectors of ``radius + 1`` bits, and each of the ``2^(radius+1) - 1``
non-zero vectors v makes one table whose key keeps the positions that are
orthogonal to v's complement.  For any ``radius`` differing positions some v
is orthogonal to all of them, so the two fingerprints share that table's
key: no link is missed.

Copies collapse to one fingerprint before that.  A key shared by many
different fingerprints is divided by a further set of masks that keeps the
same guarantee, until its groups are small; groups emit a spanning forest of
their links, never all pairs.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.llm.common import documents, shared_copy
from wordmill.operators.components import connected_components

#: Fingerprints that one task compares directly; larger groups are divided first.
GROUP_LIMIT = 2048


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as a signed 64-bit number; 0 when it has no word.

    Words are lower-cased in A-Z only.  A text with fewer words than a
    shingle is one shingle.  A bit is set if more than half of the shingle
    hashes (XXH64, seed 42) have it set, repeats counted.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], 42) for s, e in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)],
        dtype=np.uint64,
    )
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a bigint column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of.asNondeterministic()(text)


def covering_masks(radius: int, seed: int) -> list[int]:
    """Masks such that any ``radius`` bit positions are all left out by one of them."""
    rng = random.Random(seed)
    codes = [i % (1 << (radius + 1)) for i in range(64)]
    rng.shuffle(codes)
    masks = []
    for v in range(1, 1 << (radius + 1)):
        mask = sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def _forest(values: np.ndarray, names: np.ndarray, radius: int) -> tuple[list, list]:
    """Edges that connect whatever chains of links connect within one group."""
    left = np.arange(len(values))
    a, b = [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.bitwise_count(values[left] ^ values[x]) <= radius
            found, left = left[near], left[~near]
            queue.extend(found)
            a.extend([names[x]] * len(found))
            b.extend(names[found])
    return a, b


def _links_in_groups(radius: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame])
            keys = frame[["path", "key"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            last = cuts[-1] if len(cuts) else 0
            rest = frame.iloc[last:]
            yield links(frame.iloc[:last], cuts[:-1])
        if rest is not None:
            yield links(rest, [])

    def links(frame: pd.DataFrame, cuts) -> pd.DataFrame:
        a, b = [], []
        values, names = frame["fp"].to_numpy().view(np.uint64), frame["doc"].to_numpy()
        edges = [0, *cuts, len(frame)]
        for s, e in zip(edges[:-1], edges[1:], strict=True):
            if e - s == 2:  # by far the most frequent case
                if int(values[s] ^ values[s + 1]).bit_count() <= radius:
                    a.append(names[s])
                    b.append(names[s + 1])
            elif e > s:
                x, y = _forest(values[s:e], names[s:e], radius)
                a += x
                b += y
        return pd.DataFrame({"a": np.array(a, dtype="int64"), "b": np.array(b, dtype="int64")})

    return run


def fingerprint_links(prints: DataFrame, radius: int = 3, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``radius`` bits, directly or by chains.

    ``prints`` has one row per distinct fingerprint: ``fp`` and ``doc``, the
    bigint that names it.
    """
    group = Window.partitionBy("path", "key")
    found = None
    level = prints.select("fp", "doc", F.lit(0).cast("long").alias("path"), F.lit(0).cast("long").alias("kept"))
    depth = 0
    while True:
        masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius, seed=depth)])
        tables = level.select("fp", "doc", "path", "kept", F.posexplode(masks).alias("table", "mask"))
        tables = tables.select(
            "fp", "doc", F.xxhash64("path", "table").alias("path"), F.col("kept").bitwiseOR(F.col("mask")).alias("kept")
        )
        grouped = (
            tables.withColumn("key", F.col("fp").bitwiseAND(F.col("kept")))
            .withColumn("n", F.count("*").over(group))
            .filter("n > 1")
        )
        small = grouped.filter(F.col("n") <= group_limit) if depth < 5 else grouped
        links = small.select("path", "key", "fp", "doc").mapInPandas(_links_in_groups(radius), "a long, b long")
        found = links if found is None else found.union(links)
        if depth == 5:  # 63 of 64 bits are kept by now: groups have a handful of members
            return found
        level = shared_copy(grouped.filter(F.col("n") > group_limit).select("fp", "doc", "path", "kept"))
        if level.isEmpty():
            return found
        depth += 1


def _grouped_prints(docs: DataFrame, doc_id: str, text: str, shingle_words: int, radius: int) -> DataFrame:
    """``doc`` and ``fp`` of every row, with ``first``: the smallest (doc, fp) of its group, null where all ids are."""
    prints = shared_copy(docs.select(F.col(doc_id).cast("long").alias("doc"), fingerprints(F.col(text), shingle_words).alias("fp")))
    first = prints.filter("doc is not null").groupBy("fp").agg(F.min("doc").alias("doc"))
    # an id may name several rows: fingerprints get names of their own, and components their smallest id after it
    named = first.select("fp", F.col("fp").alias("doc"))
    parts = connected_components(fingerprint_links(named, radius))
    joined = first.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn("part", F.coalesce("component", "fp"))
    least = joined.groupBy("part").agg(F.min(F.struct("doc", "fp")).alias("first"))
    return prints.join(joined.select("fp", "part").join(least, "part").select("fp", "first"), "fp", "left")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits.  Null and empty texts have fingerprint 0 and
    link like any other.  Rows that repeat an id keep their own fingerprints
    and share that id's component only through their fingerprints.  A row
    without id takes part in nothing: its component is null.  An empty table
    gives an empty result; other columns are not read.
    """
    return _grouped_prints(docs, doc_id, text, shingle_words, radius).select(
        F.col("doc").alias(doc_id), F.col("fp").alias("fingerprint"), F.when(F.col("doc").isNotNull(), F.col("first.doc")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates, one of smallest id.

    Rows that share an id are told apart by fingerprint.  Rows without id all
    stay.
    """
    rows = _grouped_prints(docs, doc_id, text, shingle_words, radius).filter("doc is not null")
    rows = shared_copy(rows.select("doc", "fp", (F.struct("doc", "fp") == F.col("first")).alias("stays")))
    ids = rows.groupBy("doc").agg(F.count("*").alias("n"), F.bool_or("stays").alias("stays"))
    extra = ids.filter("n > 1 or not stays").select(F.col("doc").alias("_extra"))
    kept = docs.join(extra, docs[doc_id] == extra["_extra"], "left_anti")
    repeated = shared_copy(ids.filter("n > 1 and stays").select(F.col("doc").alias("_doc")))
    if repeated.isEmpty():
        return kept
    # only rows of repeated ids need their fingerprints again
    several = docs.join(repeated, docs[doc_id] == repeated["_doc"], "left_semi").withColumn("_fp", fingerprints(F.col(text), shingle_words))
    staying = rows.filter("stays").select(F.col("doc").alias("_doc"), F.col("fp").alias("_print"))
    one = several.join(staying, (several[doc_id] == staying["_doc"]) & (several["_fp"] == staying["_print"]), "left_semi")
    return kept.unionByName(one.dropDuplicates([doc_id, "_fp"]).drop("_fp"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document id of its group."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
