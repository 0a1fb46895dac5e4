"""Each job that carries a DuckDB statement of its result must equal it."""

import math

import duckdb
import pytest

from wordmill.plans import crawl_jobs, trend_jobs, vector_jobs

TABLES = ["crawl_pages", "term_points", "word_vectors", "topic_words"]

CASES = [
    (mod, name)
    for mod, names in (
        (crawl_jobs, ["successful_pages_since", "page_by_crawl_no", "feed_high_water_mark", "latest_feed_pages",
                      "latest_successful_texts", "newest_since_batch", "crawl_sql_view", "abbreviated_page_text"]),
        (trend_jobs, ["points_time_range", "points_tag_filter", "series_totals", "series_totals_above",
                      "term_ten_minute_sums", "term_peak_windows", "term_window_sums", "hourly_window_means",
                      "top_terms_recent", "first_points_head", "points_line_export", "points_upsert",
                      "topic_hourly_trend", "points_retention_rollup"]),
        (vector_jobs, ["word_vector_norms", "topic_dot_products", "topic_pair_cosine", "nearest_words",
                       "neighbour_distance_stats", "neighbour_euclidean_distances", "word_neighbour_weights",
                       "kmeans_assign_centres"]),
    )
    for name in names
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from datadirs import data_dir

    d = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_its_sql(spark, tables, mod, name):
    d, con = tables
    got = getattr(mod, name)(spark, d).collect()
    exp = con.execute(getattr(mod, name.upper() + "_SQL")).fetchall()
    assert _rows(got) == _rows(exp)
