"""Term-trend queries over a long points table.

A *series* is one combination of measurement, field and tag values; a null
tag is a value of its own (Spark's grouping already treats nulls as equal).
Windows are epoch-aligned: ``[k * every, (k + 1) * every)`` in microseconds.
Range filters are on the stored ``time`` column, so they reach the scan;
with a day-partitioned store the same bounds prune partitions.  Every
aggregation is partial before its shuffle, so a hot term costs one partial
row per task, not one row per point.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.sources.schemas import SERIES_KEYS

DEFAULT_NOW = datetime(2026, 10, 1, tzinfo=timezone.utc)


def _micros(t: datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return int((t - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))


def _us(d: timedelta) -> int:
    return int(d / timedelta(microseconds=1))


def ts_range(points: DataFrame, now: datetime = DEFAULT_NOW, lookback=timedelta(hours=6)) -> DataFrame:
    """Points with ``now - lookback <= time < now``."""
    hi = _micros(now)
    lo = hi - _us(lookback)
    return points.where(
        (F.col("time") >= F.timestamp_micros(F.lit(lo)))
        & (F.col("time") < F.timestamp_micros(F.lit(hi)))
    )


def ts_filter(
    points: DataFrame,
    measurement: str | None = None,
    field: str | None = None,
    tags: dict[str, str | None] | None = None,
) -> DataFrame:
    """Exact equality on measurement, field and the given tags (None means any)."""
    cond = F.lit(True)
    if measurement is not None:
        cond = cond & (F.col("measurement") == measurement)
    if field is not None:
        cond = cond & (F.col("field") == field)
    for k, v in (tags or {}).items():
        if v is not None:
            cond = cond & (F.col(k) == v)
    return points.where(cond)


def series_sum(points: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """One total per series."""
    return points.groupBy(*keys).agg(F.sum("value").cast("bigint").alias("value"))


def sum_above(totals: DataFrame, threshold: float) -> DataFrame:
    return totals.where(F.col("value") > threshold)


def _window_start(every: timedelta) -> F.Column:
    e = _us(every)
    return F.floor(F.unix_micros(F.col("time")) / F.lit(e)).cast("bigint") * F.lit(e)


def window_aggregate(
    points: DataFrame,
    every: timedelta,
    now: datetime,
    agg: str = "sum",
    keys: list[str] = SERIES_KEYS,
) -> DataFrame:
    """``(keys, wstart_us, value)`` per series and non-empty window."""
    fn = {"sum": lambda c: F.sum(c).cast("bigint"), "mean": lambda c: F.avg(c)}[agg]
    return points.withColumn("wstart_us", _window_start(every)).groupBy(*keys, "wstart_us").agg(
        fn("value").alias("value")
    )


def _stamp(wstart_us: F.Column, every: timedelta, now: datetime) -> F.Column:
    """Window end clipped to ``now``."""
    end = F.least(wstart_us + F.lit(_us(every)), F.lit(_micros(now)))
    return F.timestamp_micros(end)


def ts_rebucket(
    points: DataFrame,
    every: timedelta,
    now: datetime,
    agg: str = "sum",
    keys: list[str] = SERIES_KEYS,
) -> DataFrame:
    """Windowed aggregate stamped with the clipped window end; empty windows omitted."""
    w = window_aggregate(points, every, now, agg, keys)
    return w.select(*keys, _stamp(F.col("wstart_us"), every, now).alias("time"), "value")


def ts_window_grid(
    points: DataFrame,
    every: timedelta,
    now: datetime,
    lookback: timedelta,
    agg: str = "sum",
    keys: list[str] = SERIES_KEYS,
) -> DataFrame:
    """As :func:`ts_rebucket` over ``points`` already limited to the range, but
    every window overlapping ``[now - lookback, now)`` appears for each series,
    empty ones with a null value."""
    e = _us(every)
    hi = _micros(now)
    lo = hi - _us(lookback)
    first = (lo // e) * e
    last = ((hi - 1) // e) * e
    w = window_aggregate(points, every, now, agg, keys)
    per_series = w.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("wstart_us", "value"))).alias("m")
    )
    grid = per_series.select(
        *keys,
        "m",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(e))).alias("wstart_us"),
    )
    return grid.select(
        *keys,
        _stamp(F.col("wstart_us"), every, now).alias("time"),
        F.try_element_at("m", F.col("wstart_us")).alias("value"),
    )


def top_per_series(
    windows: DataFrame, n: int = 3, keys: list[str] = SERIES_KEYS
) -> DataFrame:
    """The n largest windows within each series (ties to the earlier time)."""
    w = Window.partitionBy(*keys).orderBy(F.col("value").desc(), F.col("time").asc())
    return windows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def top_terms(
    points: DataFrame, n: int = 10, threshold: float = 0, keys: tuple[str, ...] = ("seed_id", "term")
) -> DataFrame:
    """Totals per (seed_id, term) above ``threshold``; the n largest overall."""
    totals = (
        points.where(F.col("term").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("value").cast("bigint").alias("count"))
        .where(F.col("count") > threshold)
    )
    return totals.orderBy(
        F.col("count").desc(), F.col("term").asc_nulls_first(), F.col("seed_id").asc_nulls_first()
    ).limit(n).select("term", "seed_id", "count")


def top_terms_by_window(points: DataFrame, every: timedelta, n: int = 10) -> DataFrame:
    """``(window_end, rank, term, seed_id, count)``: the n largest totals of every window that has points.

    Totals are per feed and term; ties go to the smaller term, then feed.
    """
    totals = (
        points.where(F.col("term").isNotNull())
        .groupBy(_window_start(every).alias("start"), "term", "seed_id")
        .agg(F.sum("value").cast("bigint").alias("count"))
    )
    order = Window.partitionBy("start").orderBy(F.col("count").desc(), "term", F.col("seed_id").asc_nulls_first())
    ranked = totals.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    return ranked.select(F.timestamp_micros(F.col("start") + F.lit(_us(every))).alias("window_end"), "rank", "term", "seed_id", "count")


def ts_head(points: DataFrame, n: int = 20) -> DataFrame:
    """First n points in series order (seed_id, term, time, field, value; nulls first)."""
    order = [F.col(c).asc_nulls_first() for c in ("seed_id", "term", "time", "field", "value")]
    return points.orderBy(*order).limit(n)


def trend_lift(windows: DataFrame, n: int = 10, keys: list[str] = SERIES_KEYS, by: str = "seed_id") -> DataFrame:
    """Rank series by how far their latest window rises above their history.

    ``windows`` is a window grid (every window of the range, empty ones null).
    Per series: ``last`` is the value of the latest window, ``mean`` and ``sd``
    the population mean and standard deviation of the earlier windows (empty
    windows count as 0), and ``lift = (last - mean) / (sd + 1)``.  The n series
    with the largest lift per ``by`` value are kept (ties by term).
    """
    v = F.coalesce(F.col("value").cast("double"), F.lit(0.0))
    per = windows.groupBy(*keys).agg(
        F.max_by(v, F.col("time")).alias("last"),
        F.sum(v).alias("sv"),
        F.sum(v * v).alias("sv2"),
        F.count(F.lit(1)).alias("k"),
    )
    prev = F.col("k") - 1
    mean = F.when(prev > 0, (F.col("sv") - F.col("last")) / prev).otherwise(F.lit(0.0))
    var = F.when(
        prev > 0, (F.col("sv2") - F.col("last") * F.col("last")) / prev - mean * mean
    ).otherwise(F.lit(0.0))
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    scored = per.select(
        *keys,
        F.col("last").alias("last"),
        mean.alias("mean"),
        ((F.col("last") - mean) / (sd + 1.0)).alias("lift"),
    )
    w = Window.partitionBy(by).orderBy(F.col("lift").desc(), F.col("term").asc_nulls_first())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def fail_unless_equal(written: DataFrame, read: DataFrame, keys: list[str]) -> None:
    """Raise if any ``keys`` have another sum of ``value`` in one table than in the other."""
    both = written.select(*keys, "value").unionByName(read.select(*keys, (-F.col("value")).alias("value")))
    wrong = both.groupBy(*keys).agg(F.sum("value").alias("missing")).where(F.col("missing") != 0).limit(1).collect()
    if wrong:
        raise RuntimeError(f"the points store differs from what was written: {wrong[0].asDict()}")
