"""Term-trend jobs over the points table: ranges, filters, totals, windows,
peaks, top terms, export and merge."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import similarity as sim
from wordmill.operators import timeseries as ts
from wordmill.operators import topics
from wordmill.operators.parallel import bounded_broadcast
from wordmill.plans.vector_jobs import neighbours_sql
from wordmill.session import work_dir
from wordmill.sources.points import (
    append_points,
    export_lines,
    line_protocol,
    read_points,
    read_points_range,
    roll_up,
    upsert_points,
)
from wordmill.sources.schemas import POINT_COLUMNS
from wordmill.sources.tables import read_table

NOW = ts.DEFAULT_NOW


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_points")


def ranged(spark: SparkSession, data_dir: str, now, lookback, store_path: str | None = None) -> DataFrame:
    """Points in ``[now - lookback, now)``: from the term_points table, or from a
    day-partitioned points store (reading only the days in range) when given."""
    if store_path:
        return read_points_range(spark, store_path, now, lookback)
    return ts.ts_range(points(spark, data_dir), now, lookback)


def points_time_range(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = timedelta(hours=6),
    store_path: str | None = None,
) -> DataFrame:
    """Points in ``[now - lookback, now)``."""
    return ranged(spark, data_dir, now, lookback, store_path)


def points_tag_filter(
    spark: SparkSession,
    data_dir: str,
    measurement: str = "term_tf",
    field: str = "tf",
    seed_id: str | None = None,
    term: str | None = None,
) -> DataFrame:
    """Points matching a measurement, a field and tag values exactly."""
    return ts.ts_filter(points(spark, data_dir), measurement, field, {"seed_id": seed_id, "term": term})


def series_totals(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = timedelta(hours=3),
    store_path: str | None = None,
) -> DataFrame:
    """One total per series over the look-back range."""
    return ts.series_sum(ranged(spark, data_dir, now, lookback, store_path))


def series_totals_above(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = timedelta(hours=3),
    threshold: float = 500,
    store_path: str | None = None,
) -> DataFrame:
    """Term series whose total over the range is strictly above ``threshold``."""
    p = ts.ts_filter(ranged(spark, data_dir, now, lookback, store_path), "term_tf", "tf")
    return ts.sum_above(ts.series_sum(p), threshold)


def _term_points(spark, data_dir, now, lookback, term=None, store_path=None):
    return ts.ts_filter(ranged(spark, data_dir, now, lookback, store_path), "term_tf", None, {"term": term})


def term_ten_minute_sums(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = timedelta(hours=10),
    every: timedelta = timedelta(minutes=10),
    term: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Ten-minute sums per series stamped with the (clipped) window end."""
    return ts.ts_rebucket(_term_points(spark, data_dir, now, lookback, term, store_path), every, now)


def term_peak_windows(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = timedelta(hours=10),
    every: timedelta = timedelta(minutes=10),
    term: str | None = None,
    n: int = 3,
    store_path: str | None = None,
) -> DataFrame:
    """Each series' n busiest windows; sorting and limiting are per series."""
    sums = term_ten_minute_sums(spark, data_dir, now, lookback, every, term, store_path)
    return ts.top_per_series(sums, n)


def term_window_sums(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = timedelta(hours=6),
    every: timedelta = timedelta(hours=6),
    store_path: str | None = None,
) -> DataFrame:
    """Sum per epoch-aligned window over the range; empty windows as null."""
    p = _term_points(spark, data_dir, now, lookback, store_path=store_path)
    return ts.ts_window_grid(p, every, now, lookback, "sum")


def hourly_window_means(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = timedelta(hours=12),
    every: timedelta = timedelta(hours=1),
    store_path: str | None = None,
) -> DataFrame:
    """Mean per hourly window over the range; empty windows as null."""
    p = _term_points(spark, data_dir, now, lookback, store_path=store_path)
    return ts.ts_window_grid(p, every, now, lookback, "mean")


def top_terms_recent(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = timedelta(hours=3),
    threshold: float = 0,
    n: int = 10,
    store_path: str | None = None,
) -> DataFrame:
    """The n largest (feed, term) totals over the range, above ``threshold``."""
    p = ts.ts_filter(ranged(spark, data_dir, now, lookback, store_path), "term_tf", "tf")
    return ts.top_terms(p, n, threshold)


def first_points_head(spark: SparkSession, data_dir: str, term: str | None = None, n: int = 20) -> DataFrame:
    """The first n term points in series order, optionally for one term."""
    p = ts.ts_filter(points(spark, data_dir), "term_tf", None, {"term": term})
    return ts.ts_head(p, n).select(*POINT_COLUMNS)


def term_trend_lift(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    lookback: timedelta = timedelta(hours=24),
    every: timedelta = timedelta(hours=1),
    n: int = 10,
    store_path: str | None = None,
) -> DataFrame:
    """Per feed, the terms whose latest window rises most above their earlier windows."""
    p = ts.ts_filter(ranged(spark, data_dir, now, lookback, store_path), "term_tf", "tf")
    grid = ts.ts_window_grid(p.where(F.col("term").isNotNull()), every, now, lookback, "sum")
    return ts.trend_lift(grid, n).select("seed_id", "rank", "term", "last", "mean", "lift")


def points_line_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Term points as line-protocol text, written as text files."""
    p = points(spark, data_dir)
    export_lines(p, path or work_dir(spark, "points_lines"))
    return line_protocol(p)


def points_upsert(
    spark: SparkSession, data_dir: str, store_path: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge term points into a store keeping one point per series and time.

    The points are merged in ``batches`` slices (by a hash of the whole row)
    and then once more in full, which must leave the store unchanged.
    """
    path = store_path or work_dir(spark, "points_store")
    p = points(spark, data_dir)
    bucket = F.pmod(F.xxhash64(*POINT_COLUMNS), F.lit(batches))
    for b in range(batches):
        upsert_points(spark, p.where(bucket == b), path)
    upsert_points(spark, p, path)
    return read_points(spark, path)


def points_retention_rollup(
    spark: SparkSession, data_dir: str, now: datetime = NOW, keep: timedelta = timedelta(days=7), store_path: str | None = None
) -> DataFrame:
    """Store the term points, then merge those older than ``keep`` into hourly sums so that the store stays small.

    The cut is rounded down to a full hour.  Returns what the store then holds.
    """
    path = store_path or work_dir(spark, "rolled_points")
    append_points(points(spark, data_dir), path)
    cut = (now if now.tzinfo else now.replace(tzinfo=timezone.utc)) - keep
    roll_up(spark, path, cut.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0))
    return read_points(spark, path)


def topic_hourly_trend(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Every topic's hourly score: term counts of all feeds, each weighted by the term's closeness to the topic word.

    Points are added up by term and hour first, so a very common term costs one
    row per task and hour before it meets its topics.
    """
    v = read_table(spark, data_dir, "word_vectors")
    queries = sim.query_set(v, read_table(spark, data_dir, "topic_words"), "topic")
    lexicon = topics.topic_term_weights(sim.top_neighbours(sim.score_against_queries(v, queries), n), 0).checkpoint()
    counts = ts.ts_filter(points(spark, data_dir), "term_tf", "tf").where(F.col("term").isNotNull())
    hourly = ts.window_aggregate(counts, timedelta(hours=1), NOW, keys=["term"])
    weights = bounded_broadcast(topics.topic_weights(lexicon), queries.count() * (n + 1))
    scores = hourly.join(weights, "term").groupBy("topic", "wstart_us").agg(F.sum(F.col("value") * F.col("w")).alias("score"))
    return scores.select("topic", F.timestamp_micros(F.col("wstart_us") + 3_600_000_000).alias("time"), "score")


# Expected results as DuckDB SQL (tables registered as views) for the default parameters:
# now = 2026-10-01T00:00:00Z; the tests compare the jobs with it.

_NOW = "TIMESTAMPTZ '2026-10-01 00:00:00+00'"
_NOW_US = 1790812800000000


def _since(hours: int) -> str:
    return f"time >= {_NOW} - INTERVAL {hours} HOUR AND time < {_NOW}"


POINTS_TIME_RANGE_SQL = f"SELECT * FROM term_points WHERE {_since(6)}"

POINTS_TAG_FILTER_SQL = "SELECT * FROM term_points WHERE measurement = 'term_tf' AND field = 'tf'"

SERIES_TOTALS_SQL = f"""
SELECT measurement, field, seed_id, term, CAST(sum(value) AS BIGINT) AS value
FROM term_points WHERE {_since(3)} GROUP BY measurement, field, seed_id, term
"""

SERIES_TOTALS_ABOVE_SQL = f"""
SELECT measurement, field, seed_id, term, CAST(sum(value) AS BIGINT) AS value
FROM term_points WHERE measurement = 'term_tf' AND field = 'tf' AND {_since(3)}
GROUP BY measurement, field, seed_id, term HAVING sum(value) > 500
"""

TERM_TEN_MINUTE_SUMS_SQL = f"""
SELECT measurement, field, seed_id, term,
       make_timestamptz(least((epoch_us(time) // 600000000) * 600000000 + 600000000, {_NOW_US})) AS time,
       CAST(sum(value) AS BIGINT) AS value
FROM term_points WHERE measurement = 'term_tf' AND {_since(10)}
GROUP BY ALL
"""

TERM_PEAK_WINDOWS_SQL = f"""
SELECT measurement, field, seed_id, term, time, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY measurement, field, seed_id, term
                               ORDER BY value DESC, time ASC) AS rank
  FROM ({TERM_TEN_MINUTE_SUMS_SQL})) WHERE rank <= 3
"""


def _grid_sql(hours: int, every_us: int, agg: str, cast: str) -> str:
    lo = _NOW_US - hours * 3_600_000_000
    first = (lo // every_us) * every_us
    last = ((_NOW_US - 1) // every_us) * every_us
    return f"""
WITH p AS (SELECT * FROM term_points WHERE measurement = 'term_tf' AND {_since(hours)}),
b AS (SELECT measurement, field, seed_id, term, (epoch_us(time) // {every_us}) * {every_us} AS w,
             {agg}(value) AS v FROM p GROUP BY ALL),
s AS (SELECT DISTINCT measurement, field, seed_id, term FROM p),
g AS (SELECT range AS w FROM range({first}, {last + 1}, {every_us}))
SELECT s.measurement, s.field, s.seed_id, s.term,
       make_timestamptz(least(g.w + {every_us}, {_NOW_US})) AS time, CAST(b.v AS {cast}) AS value
FROM s CROSS JOIN g LEFT JOIN b
  ON b.measurement = s.measurement AND b.field = s.field AND b.seed_id IS NOT DISTINCT FROM s.seed_id
 AND b.term IS NOT DISTINCT FROM s.term AND b.w = g.w
"""


TERM_WINDOW_SUMS_SQL = _grid_sql(6, 6 * 3_600_000_000, "sum", "BIGINT")

HOURLY_WINDOW_MEANS_SQL = _grid_sql(12, 3_600_000_000, "avg", "DOUBLE")

TOP_TERMS_RECENT_SQL = f"""
SELECT term, seed_id, CAST(sum(value) AS BIGINT) AS count FROM term_points
WHERE measurement = 'term_tf' AND field = 'tf' AND term IS NOT NULL AND {_since(3)}
GROUP BY seed_id, term HAVING sum(value) > 0
ORDER BY count DESC, term ASC NULLS FIRST, seed_id ASC NULLS FIRST LIMIT 10
"""

FIRST_POINTS_HEAD_SQL = """
SELECT * FROM term_points WHERE measurement = 'term_tf'
ORDER BY seed_id ASC NULLS FIRST, term ASC NULLS FIRST, time ASC NULLS FIRST,
         field ASC NULLS FIRST, value ASC NULLS FIRST LIMIT 20
"""


def _esc(col: str, chars: str) -> str:
    out = col
    for c in chars:
        out = f"replace({out}, '{c}', '\\{c}')"
    return out


POINTS_LINE_EXPORT_SQL = f"""
SELECT {_esc('measurement', ', ')}
    || CASE WHEN seed_id IS NOT NULL AND seed_id <> '' THEN ',seedId=' || {_esc('seed_id', ', =')} ELSE '' END
    || CASE WHEN term IS NOT NULL AND term <> '' THEN ',term=' || {_esc('term', ', =')} ELSE '' END
    || ' ' || field || '=' || CAST(value AS VARCHAR) || 'i ' || CAST(epoch_us(time) * 1000 AS VARCHAR) AS line
FROM term_points
"""

POINTS_UPSERT_SQL = """
SELECT time, measurement, seed_id, term, field, max(value) AS value FROM term_points
GROUP BY time, measurement, seed_id, term, field
"""

TOPIC_HOURLY_TREND_SQL = f"""
WITH near AS ({neighbours_sql(200)}),
k AS (SELECT base_term, word, 1 - c AS r, stddev_samp(1 - c) OVER (PARTITION BY base_term) AS s FROM near),
w AS (SELECT base_term AS topic, word AS term, exp(-r * r / (10 * s)) AS w FROM k WHERE s <> 0
      UNION ALL SELECT DISTINCT base_term, base_term, 1.0 FROM k)
SELECT topic, time_bucket(INTERVAL 1 HOUR, time) + INTERVAL 1 HOUR AS time, sum(value * w) AS score
FROM term_points JOIN w USING (term) WHERE measurement = 'term_tf' AND field = 'tf' GROUP BY 1, 2
"""

POINTS_RETENTION_ROLLUP_SQL = f"""
SELECT date_trunc('hour', time) AS time, measurement, seed_id, term, field, CAST(sum(value) AS BIGINT) AS value
FROM term_points
WHERE time < {_NOW} - INTERVAL 7 DAY
GROUP BY ALL
UNION ALL
SELECT time, measurement, seed_id, term, field, value
FROM term_points
WHERE time >= {_NOW} - INTERVAL 7 DAY
"""
