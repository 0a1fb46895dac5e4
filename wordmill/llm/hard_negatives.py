"""Hard negatives for contrastive training, mined with an inverted multi-index.

For an anchor and each of its nearest rows of the same label (its positives),
the hard negatives are the best rows of other labels whose score lies within
a window below the positive's score: close enough to teach something, far
enough not to be a positive that was labelled wrongly.

Vectors are cut into two halves, each with its own codebook; a pair of
centres is a cell.  No row of a cell can score above the sum of its two half
bounds (anchor half times centre, plus anchor length times cell radius).  A
heap visits cells by that sum, best first, and a search ends once no cell
left can change its windows, so the result is exact.

The codebooks come from a bounded sample.  Searching the sample first also
gives each window a floor that most cells stay under.  The index is stored in
blocks of neighbouring cells, and blocks of anchors are sent to all of them.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.llm.common import shared_copy
from wordmill.operators.parallel import BROADCAST_BYTE_LIMIT, broadcast_within

#: Rows of one stored index block, and anchors of one block sent to it.
INDEX_BLOCK = 8192
ANCHOR_BLOCK = 512
#: Rows scored at once; the heap gathers cells until they hold as many.
SCORE_ROWS = 2048


def _pack(**arrays: np.ndarray) -> bytes:
    held = io.BytesIO()
    np.savez(held, **arrays)
    return held.getvalue()


def _unpack(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return {k: arrays[k] for k in arrays.files}


def grid_vectors(vectors: pd.Series, dim: int, levels: int) -> np.ndarray:
    """One row of ``floor(levels * x)`` per vector; missing last components are 0."""
    rows = np.zeros((len(vectors), dim))
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = v
    return np.floor(rows * levels)


def _narrow(rows: np.ndarray) -> np.ndarray:
    """Four bytes a component where they hold it exactly."""
    return rows.astype(np.float32) if not rows.size or np.abs(rows).max() < 1 << 24 else rows


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def fit_centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of one half; at most ``k``, fewer for fewer distinct points."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(k, len(distinct))).astype(int)]
    for _ in range(rounds):
        near = _nearest(points, centres)
        sizes = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


class MultiIndex:
    """Rows sorted into the cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, centres: tuple[np.ndarray, np.ndarray]):
        half = centres[0].shape[1]
        self.codebooks = centres
        self.halves = (slice(0, half), slice(half, None))
        rows = rows.astype(np.float64)
        codes = [_nearest(rows[:, h], c) for h, c in zip(self.halves, centres, strict=True)]
        order = np.lexsort((codes[1], codes[0]))
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.centres, self.radii, at = [], [], []
        for h, c, code in zip(self.halves, centres, codes, strict=True):
            used, place = np.unique(code[order], return_inverse=True)
            away = np.sqrt(((self.rows[:, h] - c[used][place]) ** 2).sum(axis=1))
            radius = np.zeros(len(used))
            np.maximum.at(radius, place, away)
            self.centres.append(c[used])
            self.radii.append(radius)
            at.append(place)
        pairs, starts, sizes = np.unique(at[0] * len(self.centres[1]) + at[1], return_index=True, return_counts=True)
        self.cells = {int(p): (int(s), int(s + n)) for p, s, n in zip(pairs, starts, sizes, strict=True)}

    def half_bounds(self, anchor: np.ndarray) -> list[np.ndarray]:
        return [
            c @ anchor[h] + np.linalg.norm(anchor[h]) * r
            for h, c, r in zip(self.halves, self.centres, self.radii, strict=True)
        ]

    def cells_by_bound(self, anchor: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """(bound, rows) of every filled cell, highest bound first."""
        first, second = self.half_bounds(anchor)
        by1, by2 = np.argsort(-first).tolist(), np.argsort(-second).tolist()
        first, second, width = first.tolist(), second.tolist(), len(second)
        heap = [(-first[by1[0]] - second[by2[0]], 0, 0)] if by1 else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            if (cell := self.cells.get(by1[i] * width + by2[j])) is not None:
                yield -bound, cell
            if j + 1 < len(by2):
                heapq.heappush(heap, (-first[by1[i]] - second[by2[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(by1):
                heapq.heappush(heap, (-first[by1[i + 1]] - second[by2[0]], i + 1, 0))

    def best(
        self, anchor_id: int, label: int, anchor: np.ndarray, same: bool, low: np.ndarray, high: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window low..high the (ids, scores) of its first ``k`` rows, ties by smaller id.

        Rows have the anchor's label (``same``) or another one, and never its id.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in low]
        need = np.where(low <= high, low, np.inf)  # below this a row changes nothing
        cells = self.cells_by_bound(anchor)
        ahead = next(cells, None)
        # scores are whole numbers, so half a point covers the rounding of a bound
        while ahead is not None and ahead[0] + 0.5 >= need.min(initial=np.inf):
            taken, size = [], 0
            while ahead is not None and size < SCORE_ROWS:
                taken.append(np.arange(*ahead[1]))
                size += len(taken[-1])
                ahead = next(cells, None)
            at = np.concatenate(taken)
            at = at[((self.labels[at] == label) == same) & (self.ids[at] != anchor_id)]
            scores, ids = self.rows[at] @ anchor, self.ids[at]
            for w, (old_ids, old_scores) in enumerate(found):
                fits = (scores >= need[w]) & (scores <= high[w])
                if fits.any():
                    all_ids, all_scores = np.append(old_ids, ids[fits]), np.append(old_scores, scores[fits])
                    keep = np.lexsort((all_ids, -all_scores))[:k]
                    found[w] = all_ids[keep], all_scores[keep]
                    if len(keep) == k:
                        need[w] = max(need[w], found[w][1][-1])
        return found


def _usable(embeddings: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    )
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~broken)


def _stored_index(rows: DataFrame, dim: int, levels: int, centres: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """All rows in blocks (``block``) of neighbouring cells, in the shared checkpoint folder."""
    half = centres[0].shape[1]

    @F.pandas_udf("int")
    def cell(vectors: pd.Series) -> pd.Series:
        grid = grid_vectors(vectors, dim, levels)
        return pd.Series(_nearest(grid[:, :half], centres[0]) * len(centres[1]) + _nearest(grid[:, half:], centres[1]))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), INDEX_BLOCK):
                part = batch.iloc[at : at + INDEX_BLOCK]
                grid = _narrow(grid_vectors(part["vector"], dim, levels))
                yield pd.DataFrame({"block": [_pack(ids=part["id"].to_numpy(), labels=part["label"].to_numpy(), rows=grid)]})

    # the hash lets a cell with very many rows fill several partitions
    spread = rows.withColumn("cell", cell("vector")).withColumn("place", F.xxhash64("id"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = spread.repartitionByRange(parts, "cell", "place").sortWithinPartitions("cell", "place")
    return shared_copy(ordered.select("id", "label", "vector").mapInPandas(blocks, "block binary"))


def _search(
    index: DataFrame, queries: DataFrame, sample: MultiIndex, dim: int, levels: int, same: bool, k: int, byte_limit: int
) -> DataFrame:
    """(anchor_id, window, id, score): the first ``k`` rows of every anchor's windows, over the whole index.

    ``queries`` has (id, label, vector, windows), a window being a struct of
    its number ``window`` and the scores ``low`` and ``high``.
    """

    def pack_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ANCHOR_BLOCK):
                part = batch.iloc[at : at + ANCHOR_BLOCK]
                grid, owner, window, low, high = grid_vectors(part["vector"], dim, levels), [], [], [], []
                for i, (anchor, label, windows) in enumerate(zip(part["id"], part["label"], part["windows"], strict=True)):
                    lows, highs = (np.array([w[x] for w in windows], dtype=float) for x in ("low", "high"))
                    # k rows of the sample within a window: no row below the last of them is needed
                    for w, (_, scores) in enumerate(sample.best(anchor, label, grid[i], same, lows, highs, k)):
                        owner.append(i)
                        window.append(windows[w]["window"])
                        low.append(max(lows[w], scores[-1]) if len(scores) == k else lows[w])
                        high.append(highs[w])
                packed = _pack(
                    ids=part["id"].to_numpy(), labels=part["label"].to_numpy(), rows=_narrow(grid), owner=np.array(owner, int),
                    window=np.array(window, np.int64), low=np.array(low, float), high=np.array(high, float),
                )
                yield pd.DataFrame({"anchors": [packed]})

    centres = sample.codebooks

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, anchors in zip(batch["block"], batch["anchors"], strict=True):
                part, q = MultiIndex(**_unpack(block), centres=centres), _unpack(anchors)
                first = np.searchsorted(q["owner"], np.arange(len(q["ids"]) + 1))
                out = []
                for i, (anchor, label) in enumerate(zip(q["ids"].tolist(), q["labels"].tolist(), strict=True)):
                    own = slice(first[i], first[i + 1])
                    rows = part.best(anchor, label, q["rows"][i].astype(float), same, q["low"][own], q["high"][own], k)
                    out += [(anchor, w, ids, scores) for w, (ids, scores) in zip(q["window"][own].tolist(), rows, strict=True) if len(ids)]
                if out:
                    sizes = [len(o[2]) for o in out]
                    yield pd.DataFrame({
                        "anchor_id": np.repeat([o[0] for o in out], sizes), "window": np.repeat([o[1] for o in out], sizes),
                        "id": np.concatenate([o[2] for o in out]),
                        "score": np.clip(np.concatenate([o[3] for o in out]), -(2.0**63), 2.0**63 - 1024).astype(np.int64),
                    })

    packed = shared_copy(queries.mapInPandas(pack_queries, "anchors binary"))
    size = packed.agg(F.sum(F.octet_length("anchors"))).first()[0] or 0
    rounds = 1 if size <= byte_limit else math.ceil(2 * size / byte_limit)
    found = None
    for i in range(rounds):  # anchors beyond the broadcast limit are searched in several passes over the index
        share = packed.where(F.pmod(F.xxhash64("anchors"), F.lit(rounds)) == i)
        pairs = index.crossJoin(broadcast_within(share, F.octet_length("anchors"), byte_limit))
        part = pairs.mapInPandas(look, "anchor_id long, window long, id long, score long")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    levels: int = 256,
    half_cells: int = 32,
    sample_rows: int = 10_000,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    byte_limit: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become ``floor(levels * x)``; a score is the inner product of
    two such rows, exact up to 2^53.  An anchor's positives are its best
    ``positives`` other rows of its label.  For each, the first ``negatives``
    rows of other labels scoring between ``low_percent`` and ``high_percent``
    of the positive's score are returned, numbered from 1.  Ties go to the
    smaller id.  ``is_anchor`` is a condition on ``embeddings``.

    Codebooks of ``half_cells`` centres a half are fitted on about
    ``sample_rows`` rows; every row is indexed.  Rows with a null id, label or
    vector, or with a null or non-finite component, take no part.  A shorter
    vector counts as ending in zeros.  Repeated rows are candidates of their
    own, but never for an anchor with their id; an anchor id that repeats is
    searched once, with its least label and vector.  An empty table, an anchor
    without positives and a positive score of 0 or less without rows in its
    window give no rows.
    """
    rows = _usable(embeddings, id_col, label_col, vector_col)
    n, dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n or not dim:
        return embeddings.sparkSession.createDataFrame([], schema)
    dim = max(2, dim)
    in_sample = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(max(n, sample_rows))) < sample_rows
    drawn = rows.where(in_sample).limit(2 * sample_rows).toPandas()
    if drawn.empty:
        drawn = rows.limit(1).toPandas()
    grid = grid_vectors(drawn["vector"], dim, levels)
    centres = fit_centres(grid[:, : dim // 2], half_cells), fit_centres(grid[:, dim // 2 :], half_cells)
    sample = MultiIndex(drawn["id"].to_numpy(), drawn["label"].to_numpy(), grid, centres)
    index = _stored_index(rows, dim, levels, centres)

    anchors = _usable(embeddings.where(is_anchor), id_col, label_col, vector_col)
    anchors = shared_copy(anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*"))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = shared_copy(_search(index, anchors.withColumn("windows", everything), sample, dim, levels, True, positives, byte_limit))

    # whole-number limits: low_percent * p <= 100 * score <= high_percent * p
    window = F.struct(
        F.col("rank").cast("long").alias("window"),
        F.ceil(F.col("score") * low_percent / 100).cast("double").alias("low"),
        F.floor(F.col("score") * high_percent / 100).cast("double").alias("high"),
    )
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    far = _search(index, anchors.join(windows, "id"), sample, dim, levels, False, negatives, byte_limit)
    own = near.select("anchor_id", F.col("rank").cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(own, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
