"""Mixing text sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, read at most
``max_repeats`` times.  A document's virtual finish time is the number of
words its source has sent by then, divided by the source's target; sorting
all documents by it interleaves the sources at their weights from the first
row to the last.  Every source reaches time 1 just when it has sent its
target, so cutting the sorted stream at the total budget is cutting it at
time 1; the document under the cut is taken in part.

Running totals are built from totals of slices of the shuffled order, so no
task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.llm.common import documents, shared_copy, word_count

#: The shuffled order of each source is cut into two to this power slices.
SLICE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget_share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source: rows (source, source_size, target).

    ``sizes`` has one row per source (source, source_size).  Sources in code
    point order, null last, get ``weights`` in turn and share
    ``budget_share`` of all words by weight.  No target passes ``max_repeats``
    times its source; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "most", F.col("source_size") * F.lit(float(max_repeats))
    )
    # Sources fill up in the order of most / weight; the first that does not, and all after it, share what is left.
    # Later levels are lower, so the level that holds is the highest that its source can bear.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    return (
        ranked.withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))
    )


def _place(doc_id: str, text: str, seed: int) -> Column:
    """Where a document stands in the shuffled order of its source."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def fair_order(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 7,
) -> DataFrame:
    """One row per document: its id, place, size, source_size, target, start, finish and taken.

    ``start`` and ``finish`` are the virtual times of its first turn; each
    further turn comes ``source_size / target`` later.  ``taken`` is the
    number of words the mix takes from it over all turns, whole numbers that
    add up to the source's target rounded down.

    The order within a source follows a hash of id and text, so reruns agree;
    rows alike in both tie and are interchangeable.  A null source is a source
    of its own.  Null and empty texts have size 0 and are never taken.  Only
    the three named columns are read; an empty table gives an empty result.
    """
    sized = shared_copy(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            word_count(text).alias("size"),
            _place(doc_id, text, seed).alias("place"),
        ).withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    )
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget_share, max_repeats
    )
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size")
    ahead = within.rowsBetween(Window.unboundedPreceding, -1)
    queued = sized.withColumn("ahead", F.coalesce(F.sum("size").over(ahead), F.lit(0)))
    s, t = slices.alias("s"), targets.alias("t")
    queued = (
        queued.alias("q")
        .join(s, F.col("q.source").eqNullSafe(F.col("s.source")) & (F.col("q.slice") == F.col("s.slice")))
        .join(t, F.col("q.source").eqNullSafe(F.col("t.source")))
        .select("q.doc_id", "q.place", "q.source", "q.size", "t.source_size", "t.target", (F.col("q.ahead") + F.col("s.offset")).alias("sent"))
    )
    cut = F.floor("target")
    turns = [F.greatest(F.lit(0), F.least(F.col("size"), cut - F.col("sent") - F.col("source_size") * k)) for k in range(max_repeats)]
    return queued.select(
        F.col("doc_id").alias(doc_id),
        F.col("source").alias(source),
        "place",
        "size",
        "source_size",
        "target",
        F.when(F.col("target") > 0, F.col("sent") / F.col("target")).alias("start"),
        F.when(F.col("target") > 0, (F.col("sent") + F.col("size")) / F.col("target")).alias("finish"),
        sum(turns[1:], turns[0]).cast("long").alias("taken"),
    )


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", max_repeats: int = 2, seed: int = 7, **how
) -> DataFrame:
    """The mixed stream: ``docs`` rows in the order of their virtual finish times.

    A document appears once per turn, with ``turn`` (from 0), ``finish`` and
    ``taken_words``; the last document that a source sends may be taken in
    part, and its text stays whole.  Documents without words do not appear.
    Rows are known by id and text, so an id may name several texts or be null;
    rows alike in both follow the schedule of one of them.
    """
    order = fair_order(docs, doc_id, text, source, max_repeats=max_repeats, seed=seed, **how)
    turns = order.withColumn("turn", F.explode(F.array(*[F.lit(k) for k in range(max_repeats)])))
    sent = F.round(F.col("start") * F.col("target")) + F.col("turn") * F.col("source_size")
    turns = turns.withColumn("taken_words", F.least(F.col("size"), F.floor("target") - sent).cast("long")).filter("taken_words > 0")
    turns = turns.select(
        F.col(source).alias("_source"), F.col("place").alias("_place"), "turn", (F.col("finish") + F.col("turn") * F.col("source_size") / F.col("target")).alias("finish"), "taken_words"
    ).dropDuplicates(["_source", "_place", "turn"])
    kept = [c for c in docs.columns if c not in ("turn", "finish", "taken_words")]
    same = (_place(doc_id, text, seed) == F.col("_place")) & F.col(source).eqNullSafe(F.col("_source"))
    mixed = docs.select(*kept).join(turns, same).drop("_source", "_place")
    return mixed.orderBy("finish", doc_id)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document: sources weigh 3, 1, 2 in turn and share 150% of all words."""
    order = fair_order(documents(spark, data_dir))
    return order.orderBy("finish", "doc_id").select("doc_id", "size", "source_size", "target", "taken", "source", "finish")
