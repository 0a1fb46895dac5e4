import math

import pytest
from pyspark.sql import functions as F

from wordmill.operators import similarity as sim
from wordmill.operators import topics


def _neighbours(spark, rs):
    rows = [("t", f"w{i}", 1.0 - r, i + 1) for i, r in enumerate(rs)]
    return spark.createDataFrame(rows, "base_term string, word string, cosine double, rank int")


def test_kernel_examples(spark):
    n = _neighbours(spark, [0.1, 0.2, 0.4])
    samp = [round(r.dist_val, 6) for r in topics.topic_term_weights(n, 1).orderBy("comp_term").collect()]
    pop = [round(r.weight, 6) for r in topics.neighbour_weights(n).orderBy("rank").collect()]
    assert samp == [0.993475, 0.974154, 0.900555]
    assert pop == [0.992014, 0.968437, 0.879602]
    one = topics.topic_term_weights(_neighbours(spark, [0.3]), 1).first()
    assert one.dist_val is None


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "word string, vector array<float>")


def test_neighbours_skip_zero_vectors_and_self(spark):
    v = _vectors(spark, [("a", [1.0, 0.0]), ("b", [1.0, 0.1]), ("c", [0.0, 1.0]), ("z", [0.0, 0.0]), ("d", [1.0, 0.1])])
    topics_df = spark.createDataFrame([("a",), ("a",), ("z",), ("missing",)], "topic string")
    queries = sim.query_set(v, topics_df, "topic")
    got = [(r.base_term, r.rank, r.word) for r in sim.top_neighbours(sim.score_against_queries(v, queries), 2).orderBy("rank").collect()]
    assert got == [("a", 1, "b"), ("a", 2, "d")]
    norms = {r.word: r.norm for r in sim.vector_norms(v).collect()}
    assert norms["z"] == 0.0 and math.isclose(norms["b"], math.sqrt(1.0 + 0.1**2 * 1.0), rel_tol=1e-6)


def test_unequal_lengths_fail(spark):
    v = _vectors(spark, [("a", [1.0, 0.0]), ("b", [1.0, 0.0, 2.0])])
    queries = sim.query_set(v, spark.createDataFrame([("a",)], "topic string"), "topic")
    with pytest.raises(Exception):
        sim.score_against_queries(v, queries).collect()


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_query_sets_of_any_size_are_scored_whole(spark, limit):
    v = _vectors(spark, [(f"w{i}", [float(i), 1.0]) for i in range(12)] + [("w3", [3.0, 1.0])])
    queries = sim.query_set(v.distinct(), v.select(F.col("word").alias("topic")), "topic", limit=limit)
    assert sim.score_against_queries(v, queries).count() == 13 * 12
    assert sim.topic_pairs(queries).count() == 12 * 11 / 2
    centres = sim.nearest_centres(v, queries).collect()
    assert len(centres) == 13 and all(r.word == r.centre_topic and r.sqdist == 0 for r in centres)
    assert {r.word: r.cluster for r in centres} == {w: i for i, w in enumerate(sorted(f"w{i}" for i in range(12)))}


def test_page_topic_scores(spark):
    tf = spark.createDataFrame(
        [(1, "a", 2), (1, "x", 1), (1, "z", 1), (2, "b", 1), (3, "q", 5)], "crawl_no long, term string, tf long"
    )
    lex = spark.createDataFrame(
        [("a", "x", 0.5), ("a", "y", None), ("b", "z", 0.8), ("b", "x", 0.1)],
        "base_term string, comp_term string, dist_val double",
    )
    got = [(r.crawl_no, r.rank, r.topic, round(r.score, 6)) for r in topics.page_topic_scores(tf, lex).orderBy("crawl_no", "rank").collect()]
    assert got == [(1, 1, "a", 0.625), (1, 2, "b", 0.225), (2, 1, "b", 1.0)]
