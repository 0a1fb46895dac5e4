"""Vector similarity: norms, dot products, cosines, distances, and an exact
cosine similarity join between documents' term-count bags.

Every stored vector is scored against a *query set* (topic words, centres).
While the set is small it is broadcast, so each vector row meets all queries
in one pass without a shuffle; a larger set is joined in blocks.

The document similarity join uses prefix filtering: with terms in a global
order (rarest first) and bags normalised, two documents can only reach
cosine t if they share a term among each one's shortest prefix whose
remaining suffix has norm below t.  Candidates come from joining prefixes
only, then every candidate's exact cosine is computed from the full bags.
The result is exact, and frequent terms, which sit at the end of the order,
rarely generate candidates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.functions.vectors import as_doubles, cosine_from, dot, norm, squared_distance
from wordmill.operators.components import connected_components
from wordmill.operators.crawl import number_rows
from wordmill.operators.parallel import BROADCAST_BYTE_LIMIT, broadcast_within, spread
from wordmill.session import ensure_checkpoint_dir


def vector_norms(vectors: DataFrame, id_col: str = "word", vec_col: str = "vector") -> DataFrame:
    return vectors.select(id_col, norm(F.col(vec_col)).alias("norm"))


def query_set(
    vectors: DataFrame, queries: DataFrame, query_col: str, id_col: str = "word", limit: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``(q, qv, qn)``: the distinct queries present in ``vectors``, with vector and norm.

    Kept in the shared checkpoint folder, so that scoring reads it without
    looking the queries up again, and marked for broadcast while it measures at
    most ``limit`` bytes.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    found = (
        queries.select(F.col(query_col).alias(id_col))
        .distinct()
        .join(vectors, id_col)
        .select(F.col(id_col).alias("q"), as_doubles(F.col("vector")).alias("qv"), norm(F.col("vector")).alias("qn"))
        .checkpoint(eager=True)
    )
    return broadcast_within(found, F.octet_length("q") + 8 * F.size("qv") + 64, limit)


def score_against_queries(
    vectors: DataFrame, queries: DataFrame, id_col: str = "word", vec_col: str = "vector"
) -> DataFrame:
    """``(base_term, word, dot, cosine)`` for every query and every vector row."""
    sides = spread(vectors).select(F.col(id_col).alias("word"), F.col(vec_col).alias("v"), norm(F.col(vec_col)).alias("n"))
    scored = sides.crossJoin(queries).select(F.col("q").alias("base_term"), "word", dot(F.col("qv"), F.col("v")).alias("dot"), "qn", "n")
    return scored.select("base_term", "word", "dot", cosine_from(F.col("dot"), F.col("qn"), F.col("n")).alias("cosine"))


def topic_pairs(queries: DataFrame) -> DataFrame:
    """``(a, b, cosine)`` for every pair a < b of a query set."""
    left = queries.select(F.col("q").alias("a"), F.col("qv").alias("av"), F.col("qn").alias("an"))
    return left.join(queries, F.col("a") < F.col("q")).select(
        "a", F.col("q").alias("b"), cosine_from(dot(F.col("av"), F.col("qv")), F.col("an"), F.col("qn")).alias("cosine")
    )


def nearest_centres(vectors: DataFrame, centres: DataFrame, id_col: str = "word") -> DataFrame:
    """``(word, cluster, centre_topic, sqdist)``: nearest centre, ties to the lower number.

    Centres are a query set, numbered from 0 in the order of their ids.  All
    distances of a row arise in one task, so only its least one is shuffled.
    """
    numbers = number_rows(centres.select(F.col("q").alias("centre_topic")).orderBy("centre_topic"), "number")
    rows = spread(vectors).select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("word"), "vector")
    near = F.struct(squared_distance(F.col("qv"), F.col("vector")).alias("d"), F.col("q").alias("t"))
    best = rows.crossJoin(centres).groupBy("row", "word").agg(F.min(near).alias("b"))
    return best.select("word", F.col("b.t").alias("centre_topic"), F.col("b.d").alias("sqdist")).join(numbers, "centre_topic").select(
        "word", (F.col("number") - 1).alias("cluster"), "centre_topic", "sqdist"
    )


def top_neighbours(scored: DataFrame, n: int) -> DataFrame:
    """Per query, the n most similar other words: adds ``rank``.

    Ties by word ascending; null cosines (zero vectors) never qualify.  The
    rank filter lets Spark keep only n rows per query before the shuffle.
    """
    cand = scored.where(F.col("cosine").isNotNull() & (F.col("word") != F.col("base_term")))
    w = Window.partitionBy("base_term").orderBy(F.col("cosine").desc(), F.col("word").asc())
    return (
        cand.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
    )


def euclidean_to_queries(neighbours: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Add ``distance`` between each neighbour row's word and its query word."""
    joined = neighbours.join(vectors.select("word", "vector"), "word").join(queries, F.col("base_term") == F.col("q"))
    return joined.withColumn("distance", F.sqrt(squared_distance(F.col("qv"), F.col("vector")))).drop("q", "qv", "qn")


def bag_cosine_join(
    tf: DataFrame, doc_col: str, term_col: str, threshold: float = 0.9, head_terms: int = 64
) -> DataFrame:
    """Exact ``(a, b, cosine)`` for all document pairs a < b with cosine >= threshold.

    ``tf`` is ``(doc, term, tf)`` with one row per document and term.

    Documents with identical bags (copies of a page) are first collapsed to
    one representative, keyed by a SHA-256 signature of the sorted bag, so a
    large group of copies enters candidate generation once.  The join runs on
    the distinct bags (:func:`_distinct_bag_join`); its pairs are then
    expanded to the members of both groups, and members of one group pair
    with each other at cosine 1.  Only the expansion, whose rows are all part
    of the answer, grows with the group sizes.
    """
    members, distinct_bags = _bag_copies(tf, doc_col, term_col, threshold)
    rep_pairs = _distinct_bag_join(distinct_bags, doc_col, term_col, threshold, head_terms)
    ma = members.select(F.col("rep").alias("a"), F.col(doc_col).alias("x"))
    mb = members.select(F.col("rep").alias("b"), F.col(doc_col).alias("y"))
    across = rep_pairs.join(ma, "a").join(mb, "b").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "cosine"
    )
    wa = members.select("sig", F.col(doc_col).alias("a"))
    wb = members.select("sig", F.col(doc_col).alias("b"))
    within = wa.join(wb, "sig").where(F.col("a") < F.col("b")).select(
        "a", "b", F.lit(1.0).alias("cosine")
    )
    return across.unionByName(within)


def bag_groups(tf: DataFrame, doc_col: str, term_col: str, threshold: float = 0.9, head_terms: int = 64) -> DataFrame:
    """``(doc, group)``: documents linked by chains of pairs with cosine >= threshold, named by their smallest member.

    Copies join their group by way of one representative, so a large group of
    copies adds no pairs.  Whether a pair is alike is decided in whole numbers.
    """
    members, distinct_bags = _bag_copies(tf, doc_col, term_col, threshold)
    near = _distinct_bag_join(distinct_bags, doc_col, term_col, max(threshold - 1e-9, 1e-9), head_terms)
    t = Fraction(str(threshold)) ** 2
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    exact = whole("dot") * whole("dot") * F.lit(t.denominator) >= whole("na") * whole("nb") * F.lit(t.numerator)
    groups = connected_components(near.where(exact).select("a", "b")).select(F.col("node").alias("rep"), "component")
    return members.join(groups, "rep", "left").select(doc_col, F.coalesce("component", "rep").alias("group"))


def _bag_copies(tf: DataFrame, doc_col: str, term_col: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    """``(doc, sig, rep)`` of every document, and the bags of the representatives."""
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must lie in (0, 1]")
    spark = tf.sparkSession
    ensure_checkpoint_dir(spark)
    # the signatures and the distinct bags both read the counts
    tf = tf.select(doc_col, term_col, F.col("tf").cast("long").alias("tf")).checkpoint(eager=True)
    # "<length>:<term>:<count>" entries: the length prefix makes the joined
    # bag text decodable whatever characters a term holds
    entry = F.concat_ws(
        ":", F.char_length(term_col).cast("string"), F.col(term_col), F.col("tf").cast("string")
    )
    sigs = tf.groupBy(doc_col).agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(entry)), ","), 256).alias("sig")
    )
    # the representative is the smallest member: a partial aggregate, so a
    # large group of copies costs one row per task before the shuffle
    first = sigs.groupBy("sig").agg(F.min(doc_col).alias("rep"))
    members = sigs.join(first, "sig").select(doc_col, "sig", "rep")
    reps = members.where(F.col(doc_col) == F.col("rep")).select(doc_col)
    # several branches of the join read the distinct bags: compute them once
    return members, tf.join(reps, doc_col, "left_semi").checkpoint(eager=True)


def _distinct_bag_join(
    tf: DataFrame, doc_col: str, term_col: str, threshold: float, head_terms: int
) -> DataFrame:
    """The exact join of :func:`bag_cosine_join` over documents with distinct bags.

    1. Terms are ordered globally by document frequency (rarest first).  A
       document's prefix is its terms up to the point where the remaining
       suffix has squared normalised mass below threshold^2; ``r`` is the
       norm of that suffix.
    2. Candidates are pairs sharing a prefix term.  Shared prefix terms give
       a partial dot product ``part``; every other shared term lies in the
       suffix of the document whose prefix ends first, so
       ``cosine <= part + max(r_a, r_b)``.
    3. The ``head_terms`` most frequent terms form a short dense vector per
       document: ``cosine <= head_a . head_b + |rest_a| |rest_b|``, which
       separates pages whose frequent words are spread differently.
    4. Pairs passing both bounds are scored exactly from per-document count
       maps merged with ``map_zip_with`` (linear in the two bags).
    """
    spark = tf.sparkSession
    t2 = threshold * threshold - 1e-9
    df = tf.groupBy(term_col).agg(F.count(F.lit(1)).alias("df"))
    sq = tf.groupBy(doc_col).agg(F.sum(F.col("tf") * F.col("tf")).alias("nsq"))
    bag = tf.join(df, term_col).join(sq, doc_col).withColumn(
        "w2", F.col("tf") * F.col("tf") / F.col("nsq")
    )
    # suffix mass: squared normalised weight of this term and all later terms
    suffix = Window.partitionBy(doc_col).orderBy(F.col("df").desc(), F.col(term_col).desc())
    bag = bag.withColumn(
        "mass", F.sum("w2").over(suffix.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    prefix = bag.where(F.col("mass") >= t2).select(doc_col, term_col, F.sqrt("w2").alias("w"))
    resid = bag.groupBy(doc_col).agg(
        F.sqrt(F.coalesce(F.max(F.when(F.col("mass") < t2, F.col("mass"))), F.lit(0.0))).alias("r")
    )
    pa = prefix.select(F.col(doc_col).alias("a"), term_col, F.col("w").alias("wa"))
    pb = prefix.select(F.col(doc_col).alias("b"), term_col, F.col("w").alias("wb"))
    cands = (
        pa.join(pb, term_col)
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum(F.col("wa") * F.col("wb")).alias("part"))
    )
    ra = resid.select(F.col(doc_col).alias("a"), F.col("r").alias("ra"))
    rb = resid.select(F.col(doc_col).alias("b"), F.col("r").alias("rb"))
    bound = F.col("part") + F.greatest("ra", "rb")
    survivors = cands.join(ra, "a").join(rb, "b").where(bound >= threshold - 1e-9).select("a", "b")
    # scoring is CPU-heavy per row: keep it on every shuffle partition instead of
    # letting adaptive execution coalesce the (byte-small) pair table
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    survivors = survivors.repartition(n, "a")

    head = [r[term_col] for r in df.orderBy(F.col("df").desc(), F.col(term_col)).limit(head_terms).collect()]
    weight = F.sqrt(F.col("tf") * F.col("tf") / F.col("nsq"))
    head_vec = F.array(
        *[F.coalesce(F.max(F.when(F.col(term_col) == F.lit(h), weight)), F.lit(0.0)) for h in head]
    ) if head else F.array().cast("array<double>")
    head_mass = F.coalesce(F.sum(F.when(F.col(term_col).isin(head), weight * weight)), F.lit(0.0)) if head else F.lit(0.0)
    # the head bound needs only the short head vectors; full count maps are
    # joined afterwards, for the few pairs that pass it
    norms = tf.join(sq, doc_col)
    heads = norms.groupBy(doc_col).agg(head_vec.alias("h"), head_mass.alias("hm"))
    head_a = heads.select(F.col(doc_col).alias("a"), F.col("h").alias("ha"), F.col("hm").alias("hma"))
    head_b = heads.select(F.col(doc_col).alias("b"), F.col("h").alias("hb"), F.col("hm").alias("hmb"))
    head_dot = F.aggregate(F.zip_with("ha", "hb", lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    rest = F.sqrt(F.greatest(1.0 - F.col("hma"), F.lit(0.0))) * F.sqrt(F.greatest(1.0 - F.col("hmb"), F.lit(0.0)))
    bounded = (
        survivors.join(head_a, "a").join(head_b, "b")
        .where(head_dot + rest >= threshold - 1e-9)
        .select("a", "b")
    )
    bags = norms.groupBy(doc_col).agg(
        F.map_from_entries(F.collect_list(F.struct(term_col, "tf"))).alias("m"),
        F.first("nsq").cast("double").alias("nsq"),
    )
    side_a = bags.select(F.col(doc_col).alias("a"), F.col("m").alias("ma"), F.col("nsq").alias("na"))
    side_b = bags.select(F.col(doc_col).alias("b"), F.col("m").alias("mb"), F.col("nsq").alias("nb"))
    pairs = bounded.join(side_a, "a").join(side_b, "b")
    products = F.map_zip_with(
        "ma", "mb", lambda k, x, y: F.coalesce(x, F.lit(0)) * F.coalesce(y, F.lit(0))
    )
    dot = F.aggregate(F.map_values(products), F.lit(0).cast("long"), lambda acc, v: acc + v)
    scored = pairs.select(
        "a", "b", "na", "nb", dot.alias("dot"), (dot.cast("double") / F.sqrt(F.col("na") * F.col("nb"))).alias("cosine")
    )
    return scored.where(F.col("cosine") >= threshold)
