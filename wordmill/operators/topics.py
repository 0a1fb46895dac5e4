"""Topic lexicons: neighbours of topic words weighted by a Gaussian kernel.

For each topic, r = 1 - cosine over its top-n neighbours and the spread is
a windowed standard deviation over those n rows, so all topics are handled
in one plan and one write, with no per-topic driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.operators.parallel import bounded_broadcast


def topic_term_weights(neighbours: DataFrame, grp_ts: int) -> DataFrame:
    """``(base_term, comp_term, dist_val, grp_ts)``: exp(-r^2 / (10 s)), s = stddev_samp(r)."""
    r = 1.0 - F.col("cosine")
    s = F.stddev_samp(r).over(Window.partitionBy("base_term"))
    dist = F.when(s.isNotNull() & (s != 0), F.exp(-(r * r) / (10.0 * s)))
    return neighbours.select(
        "base_term",
        F.col("word").alias("comp_term"),
        dist.alias("dist_val"),
        F.lit(int(grp_ts)).cast("bigint").alias("grp_ts"),
    )


def neighbour_weights(neighbours: DataFrame) -> DataFrame:
    """``(base_term, rank, word, similarity, rvsim, weight)`` with the population spread."""
    rv = 1.0 - F.col("cosine")
    p = F.stddev_pop(rv).over(Window.partitionBy("base_term"))
    weight = F.when(p.isNotNull() & (p != 0), F.exp(-(rv * rv) / (10.0 * p)))
    return neighbours.select(
        "base_term",
        "rank",
        "word",
        F.col("cosine").alias("similarity"),
        rv.alias("rvsim"),
        weight.alias("weight"),
    )


def distance_stats(neighbours: DataFrame) -> DataFrame:
    """Per topic: count, mean, sample variance and sample std of r = 1 - cosine."""
    r = 1.0 - F.col("cosine")
    return neighbours.groupBy("base_term").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.avg(r).alias("avg_r"),
        F.var_samp(r).alias("var_r"),
        F.stddev_samp(r).alias("std_r"),
    )


def topic_weights(lexicon: DataFrame, term_col: str = "term") -> DataFrame:
    """``(topic, term, w)`` of a lexicon ``(base_term, comp_term, dist_val)``; each topic word itself weighs 1."""
    weights = lexicon.where(F.col("dist_val").isNotNull()).select(
        F.col("base_term").alias("topic"), F.col("comp_term").alias(term_col), F.col("dist_val").alias("w")
    )
    selves = lexicon.select(F.col("base_term").alias("topic")).distinct().select(
        "topic", F.col("topic").alias(term_col), F.lit(1.0).alias("w")
    )
    return weights.unionByName(selves)


def page_topic_scores(
    tf: DataFrame,
    lexicon: DataFrame,
    doc_col: str = "crawl_no",
    term_col: str = "term",
    n: int = 3,
    lexicon_rows: int | None = None,
) -> DataFrame:
    """Score documents against topic lexicons: ``(doc, rank, topic, score)``.

    ``tf`` is ``(doc, term, tf)``; ``lexicon`` is ``(base_term, comp_term,
    dist_val)``, to which each topic word itself is added with weight 1.
    score = sum of tf x weight over the document's terms, divided by its total
    term count.  The n best topics per document (ties by topic) are kept;
    documents matching no lexicon term give no rows.  ``lexicon_rows`` bounds
    the lexicon (topics x neighbours); within the broadcast bound the lexicon
    is broadcast, otherwise the planner chooses.
    """
    weights = topic_weights(lexicon, term_col)
    totals = tf.groupBy(doc_col).agg(F.sum("tf").alias("total"))
    scored = (
        tf.join(weights if lexicon_rows is None else bounded_broadcast(weights, lexicon_rows), term_col)
        .groupBy(doc_col, "topic")
        .agg(F.sum(F.col("tf") * F.col("w")).alias("s"))
        .join(totals, doc_col)
        .select(doc_col, "topic", (F.col("s") / F.col("total")).alias("score"))
    )
    w = Window.partitionBy(doc_col).orderBy(F.col("score").desc(), F.col("topic").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(doc_col, "rank", "topic", "score")
