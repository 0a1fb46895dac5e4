"""Keeping a points store right and small: corrections of counted pages, roll-ups of old points."""

import collections
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from wordmill.sources import points as store
from wordmill.sources.schemas import POINTS_SCHEMA

CUT = datetime(2026, 3, 2, 5, tzinfo=timezone.utc)


def _points(spark, rows):
    """Rows of (minutes from the cut, feed, term, value)."""
    made = [(CUT + timedelta(minutes=m), "term_tf", feed, term, "tf", v) for m, feed, term, v in rows]
    return spark.createDataFrame(made, POINTS_SCHEMA)


def _stored(spark, path):
    rows = store.read_points(spark, path).select(F.unix_seconds("time"), "seed_id", "term", "value").collect()
    return collections.Counter(((int(t - CUT.timestamp())) // 60, f, w, v) for t, f, w, v in rows)


ROWS = [(-1, "1", "a", 2), (-60, "1", "a", 3), (-61, "1", "a", 5), (-2000, None, "a", 1), (-2000, None, "a", 1), (0, "1", "a", 7), (0, "1", "a", 7), (5, "1", "A", 1)]
ROLLED = collections.Counter([(-60, "1", "a", 5), (-120, "1", "a", 5), (-2040, None, "a", 2), (0, "1", "a", 7), (0, "1", "a", 7), (5, "1", "A", 1)])


def test_old_points_become_hourly_sums_once(spark, tmp_path):
    path = f"{tmp_path}/p"
    store.append_points(_points(spark, ROWS), path)
    store.roll_up(spark, path, CUT)
    assert _stored(spark, path) == ROLLED
    settled = {f for f, d in store._day_files(spark, path).items() if d < CUT.date()}
    store.roll_up(spark, path, CUT)
    assert _stored(spark, path) == ROLLED
    # a settled day is not written again until a late point comes in
    assert settled <= set(store._day_files(spark, path))
    store.append_points(_points(spark, [(-2035, None, "a", 10)]), path)
    store.roll_up(spark, path, CUT)
    assert _stored(spark, path) == ROLLED - collections.Counter([(-2040, None, "a", 2)]) + collections.Counter([(-2040, None, "a", 12)])


@pytest.mark.parametrize("replaced", [False, True])
def test_a_roll_up_that_stopped_is_finished_by_the_next_write(spark, tmp_path, monkeypatch, replaced):
    path = f"{tmp_path}/p"
    store.append_points(_points(spark, ROWS), path)
    write = store._write_days

    def stop(points, to):
        if replaced:
            write(points.where(F.col("time") < F.lit(CUT - timedelta(days=1))), to)
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(store, "_write_days", stop)
        with pytest.raises(InterruptedError):
            store.roll_up(spark, path, CUT)
    store.append_points(_points(spark, [(9, "2", "b", 4)]), path)
    assert _stored(spark, path) == ROLLED + collections.Counter([(9, "2", "b", 4)])


def test_days_without_new_points_end_up_empty(spark, tmp_path):
    path = f"{tmp_path}/p"
    store.append_points(_points(spark, ROWS), path)
    days = sorted(set(store._day_files(spark, path).values()))
    store.replace_days(_points(spark, [(1, "1", "z", 1)]), path, days)
    assert _stored(spark, path) == collections.Counter([(1, "1", "z", 1)])
