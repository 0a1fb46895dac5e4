"""Plan shape: filters reach the scan, limits stay bounded, no Python or
cartesian products where built-ins suffice."""

import re

from wordmill.plans import crawl_jobs, trend_jobs, vector_jobs


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_filters_are_pushed_and_top_k_bounded(spark, sf01):
    plan = _plan(crawl_jobs.newest_since_batch(spark, sf01))
    assert "TakeOrderedAndProject(limit=100" in plan
    assert "PushedFilters: [IsNotNull(seed_no), IsNotNull(status), IsNotNull(crawl_no), EqualTo(seed_no,9), EqualTo(status,SUCC)" in plan
    # the text is read only where the key can reach the newest n rows
    assert "GreaterThanOrEqual(crawl_no," in plan
    assert "url" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_time_range_is_pushed_and_aggregation_partial(spark, sf01):
    plan = _plan(trend_jobs.term_window_sums(spark, sf01))
    assert "GreaterThanOrEqual(time" in plan and "LessThan(time" in plan
    assert "partial_sum" in plan
    assert "Python" not in plan


def test_neighbours_meet_a_broadcast_query_set_under_a_partial_group_limit(spark, sf01):
    plan = _plan(vector_jobs.nearest_words(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastNestedLoopJoin" in plan
    for banned in ("CartesianProduct", "Python"):
        assert banned not in plan


def test_broadcast_only_within_the_row_bound(spark):
    from wordmill.operators.parallel import bounded_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small, 10), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(bounded_broadcast(small, 10, limit=5), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_number_rows_counts_across_partitions_without_python(spark):
    from pyspark.sql import functions as F

    from wordmill.operators.crawl import number_rows

    keys = [(k * 7919) % 10007 for k in range(5000)] + [None, None]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    # keep the sort's eight range partitions, as on a large input
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_rows(df.orderBy(F.col("k").desc_nulls_last()), "rank")
        assert got.select(F.spark_partition_id()).distinct().count() > 1
        assert "Python" not in _plan(got)
        rows = sorted((r["rank"], r.k) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted(keys, key=lambda k: (k is None, -(k or 0)))
    assert [r for r, _ in rows] == list(range(1, len(keys) + 1))
    assert [k for _, k in rows] == want


def test_unlimited_feed_listing_matches_sorted_feed(spark, odd):
    from wordmill.operators.crawl import latest_pages
    from wordmill.sources.tables import read_table

    crawl = read_table(spark, odd, "crawl_pages")
    got = [(r["rank"], r.crawl_no) for r in latest_pages(crawl, 9, n=None, offset=3).orderBy("rank").collect()]
    keys = sorted((r.crawl_no for r in crawl.where("seed_no = 9").collect()), reverse=True)
    assert got == [(i + 1, k) for i, k in enumerate(keys)][3:] and len(got) > 0


def test_tables_of_words_never_pass_through_the_spark_driver(spark, sf01):
    from wordmill.plans.common import page_tokens

    joins = [line for line in _plan(page_tokens(spark, sf01)).split("\n") if re.search(r"Join \[word#\d+\], \[word#\d+\], Inner", line)]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_places_of_phrases_never_pass_through_the_spark_driver(spark, sf01):
    from wordmill.plans.common import page_tokens

    joins = [line for line in _plan(page_tokens(spark, sf01, with_user=True)).split("\n") if "LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_morphs_found_in_words_never_pass_through_the_spark_driver(spark, sf01):
    from wordmill.plans.common import page_tokens

    joins = [line for line in _plan(page_tokens(spark, sf01)).split("\n") if re.search(r"Join \[word#\d+\], \[word#\d+\], LeftOuter", line)]
    assert joins and all("SortMergeJoin" in line for line in joins)
