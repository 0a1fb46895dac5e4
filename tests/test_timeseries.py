from datetime import datetime, timedelta, timezone

from wordmill.operators import timeseries as ts
from wordmill.sources.schemas import POINTS_SCHEMA

NOW = datetime(2026, 10, 1, tzinfo=timezone.utc)


def _points(spark, rows):
    return spark.createDataFrame(
        [(NOW - d, "term_tf", s, t, "tf", v) for d, s, t, v in rows], POINTS_SCHEMA
    )


def test_range_edges(spark):
    p = _points(spark, [(timedelta(hours=6), "1", "a", 1), (timedelta(0), "1", "a", 2), (timedelta(microseconds=1), "1", "a", 4)])
    got = sorted(r.value for r in ts.ts_range(p, NOW, timedelta(hours=6)).collect())
    assert got == [1, 4]


def test_window_grid_fills_empty_windows_and_clips(spark):
    now = NOW - timedelta(minutes=30)  # off the grid
    p = spark.createDataFrame(
        [(now - timedelta(minutes=5), "term_tf", None, "a", "tf", 3), (now - timedelta(minutes=5), "term_tf", None, "a", "tf", 3)],
        POINTS_SCHEMA,
    )
    rng = ts.ts_range(p, now, timedelta(hours=2))
    got = sorted((r.time, r.value) for r in ts.ts_window_grid(rng, timedelta(hours=1), now, timedelta(hours=2)).collect())
    naive = now.replace(tzinfo=None)
    assert got == [
        (datetime(2026, 9, 30, 22, 0), None),
        (datetime(2026, 9, 30, 23, 0), None),
        (naive, 6),
    ]


def test_rebucket_and_peaks_per_series(spark):
    rows = [
        (timedelta(minutes=5), "1", "a", 5),
        (timedelta(minutes=15), "1", "a", 5),
        (timedelta(minutes=25), "1", "a", 9),
        (timedelta(minutes=25), None, "a", 1),
    ]
    sums = ts.ts_rebucket(_points(spark, rows), timedelta(minutes=10), NOW)
    peaks = ts.top_per_series(sums, 2).collect()
    got = sorted((r.seed_id or "", r.rank, r.value, r.time.minute) for r in peaks)
    assert got == [("", 1, 1, 40), ("1", 1, 9, 40), ("1", 2, 5, 50)]


def test_top_terms_ties_and_threshold(spark):
    rows = [(timedelta(minutes=1), "1", "b", 5), (timedelta(minutes=1), "2", "a", 5), (timedelta(minutes=1), None, "a", 5), (timedelta(minutes=1), "1", "c", 1)]
    got = [(r.term, r.seed_id, r["count"]) for r in ts.top_terms(_points(spark, rows), 3, threshold=1).collect()]
    assert got == [("a", None, 5), ("a", "2", 5), ("b", "1", 5)]


def test_trend_lift_ranks_rising_terms(spark):
    rows = [
        (timedelta(minutes=30), "1", "up", 9),  # latest hour
        (timedelta(hours=2, minutes=30), "1", "up", 1),
        (timedelta(minutes=30), "1", "flat", 2),
        (timedelta(hours=1, minutes=30), "1", "flat", 2),
        (timedelta(hours=2, minutes=30), "1", "flat", 2),
    ]
    p = ts.ts_range(_points(spark, rows), NOW, timedelta(hours=3))
    grid = ts.ts_window_grid(p, timedelta(hours=1), NOW, timedelta(hours=3))
    got = {r.term: (r.rank, r.last, round(r.mean, 6), round(r.lift, 6)) for r in ts.trend_lift(grid, 5).collect()}
    # up: earlier windows 1, 0 -> mean 0.5, sd 0.5; flat: 2, 2 -> mean 2, sd 0
    assert got == {"up": (1, 9.0, 0.5, round(8.5 / 1.5, 6)), "flat": (2, 2.0, 2.0, 0.0)}
