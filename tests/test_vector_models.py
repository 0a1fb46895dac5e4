"""Vector and recommendation jobs without a SQL statement: brute force and laws."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from datadirs import data_dir
from wordmill.operators import recommend as rec
from wordmill.plans import model_jobs, vector_jobs


def _vectors(spark, d):
    return {r.word: np.array(r.vector, dtype=np.float64) for r in spark.read.parquet(f"{d}/word_vectors.parquet").collect()}


def test_silhouette_matches_pairwise_definition(spark):
    d = data_dir("sf0.01")
    vec = _vectors(spark, d)
    assign = {r.word: r.cluster for r in vector_jobs.kmeans_assign_centres(spark, d).collect()}
    words = sorted(vec)
    members = collections.defaultdict(list)
    for w in words:
        members[assign[w]].append(w)
    s = []
    for w in words:
        own = members[assign[w]]
        if len(own) == 1:
            s.append(0.0)
            continue
        dist = lambda o: float(np.sum((vec[w] - vec[o]) ** 2))
        a = sum(dist(o) for o in own if o != w) / (len(own) - 1)
        b = min(sum(dist(o) for o in m) / len(m) for c, m in members.items() if c != assign[w])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    got = vector_jobs.cluster_silhouette(spark, d).first()
    assert got.cnt == len(words) and abs(got.silhouette - sum(s) / len(s)) < 1e-6


def test_topic_lexicon_kernel_on_stored_vectors(spark):
    d = data_dir("sf0.01")
    vec = _vectors(spark, d)
    topics = sorted({r.topic for r in spark.read.parquet(f"{d}/topic_words.parquet").collect()} & set(vec))
    got = {(r.base_term, r.comp_term): r.dist_val for r in vector_jobs.topic_term_lexicon(spark, d, grp_ts=7).collect()}
    exp = {}
    for t in topics:
        qn = np.linalg.norm(vec[t])
        if qn == 0:
            continue
        cos = sorted(
            ((-(float(vec[t] @ vec[w]) / (qn * np.linalg.norm(vec[w]))), w) for w in vec if w != t and np.linalg.norm(vec[w]) > 0)
        )[:200]
        r = [1 + c for c, _ in cos]
        sd = float(np.std(r, ddof=1)) if len(r) > 1 else None
        for (c, w), ri in zip(cos, r):
            exp[(t, w)] = math.exp(-ri * ri / (10 * sd)) if sd else None
    assert set(got) == set(exp)
    assert all((got[k] is None and exp[k] is None) or abs(got[k] - exp[k]) < 1e-6 for k in exp)


def test_recommendation_laws(spark):
    d = data_dir("sf0.01")
    model, train, _ = model_jobs._split_fit(spark, d, seed=1)
    items = rec.recommend_items(model, 10)
    users = rec.recommend_users(model, 10)
    n_movies = train.select("movie_id").distinct().count()
    per_user = items.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("movie_id").alias("k"))
    assert per_user.where((F.col("n") != min(10, n_movies)) | (F.col("k") != F.col("n"))).count() == 0
    assert per_user.count() == train.select("user_id").distinct().count()
    w = items.alias("x").join(items.alias("y"), (F.col("x.user_id") == F.col("y.user_id")) & (F.col("y.rank") == F.col("x.rank") + 1))
    assert w.where(F.col("y.score") > F.col("x.score")).count() == 0
    pred = rec.predict_pairs(model, items.select("user_id", "movie_id", "score"))
    assert pred.where(F.abs(F.col("prediction") - F.col("score")) > 1e-5).count() == 0
    sub = model_jobs.subset_recommendations(spark, d, seed=1)
    u = sub.where("kind = 'user'").select(F.col("id").alias("user_id"), "rank", F.col("other_id").alias("movie_id"), "score")
    m = sub.where("kind = 'movie'").select(F.col("id").alias("movie_id"), "rank", F.col("other_id").alias("user_id"), "score")
    assert u.count() == 30 and m.count() == 30
    assert u.exceptAll(items.join(u.select("user_id").distinct(), "user_id").select(*u.columns)).count() == 0
    assert m.exceptAll(users.join(m.select("movie_id").distinct(), "movie_id").select(*m.columns)).count() == 0


def test_split_share_on_stored_ratings(spark):
    d = data_dir("sf0.1")
    sides = model_jobs.ratings_train_test_split(spark, d)
    valid = spark.read.parquet(f"{d}/movie_ratings.parquet").dropna(subset=["user_id", "movie_id", "rating"])
    assert sides.count() == valid.count() >= 10000
    share = sides.where("side = 'test'").count() / sides.count()
    assert abs(share - 0.2) <= 0.015
    assert sides.drop("side").exceptAll(valid).count() == 0


def test_a_lexicon_stamp_names_one_run(spark, tmp_path):
    run = lambda stamp: vector_jobs.topic_term_lexicon(spark, data_dir("odd"), n=3, grp_ts=stamp, lexicon_path=str(tmp_path / "lexicon"))
    first = run(7).count()
    assert run(8).count() == first > 0
    with pytest.raises(Exception, match="(?i)exist"):
        run(7)
