import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wordmill.operators import recommend as rec
from wordmill.sources import files
from wordmill.sources.points import line_protocol, read_points, upsert_points
from wordmill.sources.schemas import POINTS_SCHEMA


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_ratings_csv_scan_fails_on_malformed_lines(spark):
    d = _scratch()
    _write(f"{d}/good/part.csv", "1,2,3.5\n1,2,3.5\n4,5,0\n")
    got = sorted(tuple(r) for r in files.ratings_csv_scan(spark, f"{d}/good").collect())
    assert got == [(1, 2, 3.5), (1, 2, 3.5), (4, 5, 0.0)]
    for i, bad in enumerate(("\n", "1,2,\n", "1,2,3,4\n", "1,x,3\n", "1,2\n")):
        _write(f"{d}/bad{i}/part.csv", "1,2,3.5\n" + bad)
        with pytest.raises(Exception):
            files.ratings_csv_scan(spark, f"{d}/bad{i}").collect()


def test_delimited_scan_requires_four_fields(spark):
    d = _scratch()
    _write(f"{d}/good/p.txt", "1::2::3.5::1700000000\n")
    assert [tuple(r) for r in files.ratings_delimited_scan(spark, f"{d}/good").collect()] == [(1, 2, 3.5, 1700000000)]
    for i, bad in enumerate(("1::2::3.5\n", "1::2::3.5::17::9\n", "1::::3.5::17\n", "a::2::3::4\n")):
        _write(f"{d}/bad{i}/p.txt", bad)
        with pytest.raises(Exception):
            files.ratings_delimited_scan(spark, f"{d}/bad{i}").collect()


def test_libsvm_scan_restores_zeros(spark):
    d = _scratch()
    _write(f"{d}/v/p.txt", "0 1:0.5 3:-2\n1\n2 2:0.1\n")
    got = {r.label: r.features for r in files.libsvm_scan(spark, f"{d}/v", float_values=True).collect()}
    assert got[0.0] == [0.5, 0.0, -2.0] and got[1.0] == [0.0, 0.0, 0.0]
    assert got[2.0][1] == float(__import__("numpy").float32(0.1))


def test_split_is_reproducible_and_balanced(spark):
    df = spark.range(20000).select(
        (F.col("id") % 500).alias("user_id"), (F.col("id") % 37).alias("movie_id"),
        F.lit(3.0).cast("float").alias("rating"), F.col("id").alias("rated_at"),
    )
    a = rec.split_sides(df, rec.RATING_COLUMNS, seed=5)
    b = rec.split_sides(df.repartition(7), rec.RATING_COLUMNS, seed=5)
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("side") == "test").count() / 20000
    assert abs(share - 0.2) < 0.015
    dup = rec.split_sides(spark.createDataFrame([(1, 2, 3.0, 4)] * 50, "user_id long, movie_id long, rating float, rated_at long"), rec.RATING_COLUMNS)
    assert dup.select("side").distinct().count() == 1


def test_als_user_with_zero_ratings_predicts_zero(spark):
    rows = [(u, i, float((u * i) % 5 + 1)) for u in range(1, 20) for i in range(1, 15)]
    rows += [(99, i, 0.0) for i in range(1, 15)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating float")
    model = rec.als_fit(df, rank=5, max_iter=5, seed=3)
    preds = rec.predict_pairs(model, df.where("user_id = 99")).collect()
    assert all(abs(r.prediction) < 1e-6 for r in preds)
    unknown = spark.createDataFrame([(12345, 1, 1.0)], "user_id long, movie_id long, rating float")
    assert rec.predict_pairs(model, unknown).count() == 0
    top = rec.recommend_items(model, 3).where("user_id = 1").orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3] and top[0].score >= top[1].score >= top[2].score


@pytest.mark.parametrize(
    ("recommend", "name", "parts"),
    [
        (rec.recommend_items, "recommendForUserSubset", [3, 3, 1]),
        (rec.recommend_users, "recommendForItemSubset", [3, 2]),
    ],
)
def test_recommendations_for_all_are_asked_for_in_bounded_parts(spark, monkeypatch, recommend, name, parts):
    rows = [(u, m, float(1 + (u * m + u) % 5)) for u in range(1, 8) for m in range(1, 6)]
    model = rec.als_fit(spark.createDataFrame(rows, "user_id long, movie_id long, rating float"), rank=3, seed=3)
    whole = sorted(recommend(model, 2).collect())
    asked, ask = [], getattr(model.als, name)
    monkeypatch.setattr(model.als, name, lambda some, n: asked.append(some.count()) or ask(some, n))
    monkeypatch.setattr(rec, "RANKED_AT_ONCE", 3)
    assert sorted(recommend(model, 2).collect()) == whole
    assert asked == parts


def test_recommendation_ties_go_to_the_smaller_id_whatever_its_size(spark):
    big = 1 << 40
    rows = [(big + u, big + i, float((u * i) % 5 + 1)) for u in range(1, 20) for i in range(1, 15)]
    rows += [(5, big + i, 0.0) for i in range(1, 15)] + [(big + u, 7, 0.0) for u in range(1, 20)]
    model = rec.als_fit(spark.createDataFrame(rows, "user_id long, movie_id long, rating float"), rank=5, seed=3)
    items, users = rec.recommend_items(model, 4), rec.recommend_users(model, 4)
    unrated = items.where("user_id = 5").orderBy("rank").collect()
    assert [(r.rank, r.movie_id, r.score) for r in unrated] == [(1, 7, 0), (2, big + 1, 0), (3, big + 2, 0), (4, big + 3, 0)]
    assert [r.user_id for r in users.where("movie_id = 7").orderBy("rank").collect()] == [5, big + 1, big + 2, big + 3]
    assert items.count() == 20 * 4 and users.count() == 15 * 4
    chosen = spark.createDataFrame([(5,), (big + 3,), (1,)], "user_id long")
    assert {r.user_id for r in rec.recommend_items(model, 4, chosen).collect()} == {5, big + 3}


def test_upsert_keeps_max_and_is_idempotent(spark):
    from datetime import datetime

    t = datetime(2026, 9, 1, 12, 0)
    p1 = spark.createDataFrame([(t, "term_tf", None, "a", "tf", 3), (t, "term_tf", None, "a", "tf", 3)], POINTS_SCHEMA)
    p2 = spark.createDataFrame([(t, "term_tf", None, "a", "tf", 2), (t, "term_tf", "1", "a", "tf", 1)], POINTS_SCHEMA)
    path = _scratch() + "/store"
    upsert_points(spark, p1, path)
    upsert_points(spark, p2, path)
    first = sorted((r.seed_id or "", r.value) for r in read_points(spark, path).collect())
    upsert_points(spark, p2, path)
    assert first == [("", 3), ("1", 1)]
    assert sorted((r.seed_id or "", r.value) for r in read_points(spark, path).collect()) == first


def test_upsert_reads_and_rewrites_only_its_days(spark):
    from datetime import datetime

    from wordmill.sources.points import _store

    d1, d2 = datetime(2026, 9, 1, 23, 59), datetime(2026, 9, 2, 0, 1)
    path = _scratch() + "/store"
    upsert_points(spark, spark.createDataFrame(
        [(d1, "term_tf", "1", "a", "tf", 5), (d2, "term_tf", "1", "a", "tf", 7)], POINTS_SCHEMA), path)
    upsert_points(spark, spark.createDataFrame([(d2, "term_tf", "1", "a", "tf", 9)], POINTS_SCHEMA), path)
    got = sorted((r.time, r.value) for r in read_points(spark, path).collect())
    assert got == [(d1, 5), (d2, 9)]
    plan = _store(spark, path).where("day IN (DATE '2026-09-02')")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-09-02" in plan


def test_line_protocol_escapes_tags(spark):
    from datetime import datetime, timezone

    t = datetime(1970, 1, 1, 0, 0, 1, tzinfo=timezone.utc)
    p = spark.createDataFrame([(t, "term tf", "", "a b,c=d", "tf", 7), (t, "m", None, None, "tf", 1)], POINTS_SCHEMA)
    assert [r.line for r in line_protocol(p).collect()] == [
        "term\\ tf,term=a\\ b\\,c\\=d tf=7i 1000000000",
        "m tf=1i 1000000000",
    ]


def test_store_range_reads_only_needed_days(spark):
    from datetime import datetime, timedelta, timezone

    from wordmill.sources.points import read_points_range, write_points

    base = datetime(2026, 9, 1, tzinfo=timezone.utc)
    rows = [(base + timedelta(hours=h), "term_tf", "1", "a", "tf", h) for h in range(0, 96, 5)]
    path = _scratch() + "/store"
    write_points(spark.createDataFrame(rows, POINTS_SCHEMA), path)
    now = base + timedelta(days=2, hours=3)
    got = read_points_range(spark, path, now, timedelta(hours=6))
    assert sorted(r.value for r in got.collect()) == [h for h in range(0, 96, 5) if 45 <= h < 51]
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-09-02" in plan


def test_trend_jobs_read_a_points_store(spark, sf01):
    from wordmill.plans import trend_jobs
    from wordmill.sources.points import write_points

    path = _scratch() + "/store"
    write_points(trend_jobs.points(spark, sf01), path)
    for job in (trend_jobs.top_terms_recent, trend_jobs.term_window_sums, trend_jobs.series_totals):
        a = job(spark, sf01)
        b = job(spark, sf01, store_path=path)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
