import shutil
import tempfile

from datadirs import data_dir
from pyspark.sql import functions as F

from wordmill.operators.crawl import successful_since
from wordmill.plans import stream_jobs
from wordmill.sources.schemas import CRAWL_SCHEMA
from wordmill.sources.tables import read_table
from wordmill.streaming.ingest import land_new_pages
from wordmill.streaming.term_points import stream_term_points, summed_term_points
from wordmill.operators.tagging import noun_tokens, tag_pages


def _split_crawl(spark, odd, parts=3):
    """Copy the crawl table into a folder of several part files (later keys in later files)."""
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    crawl = read_table(spark, odd, "crawl_pages")
    crawl.repartitionByRange(parts, "crawl_no").write.parquet(f"{d}/crawl_pages.parquet")
    return d, crawl


def test_ingest_resumes_without_loss_or_duplicates(spark, odd):
    d, crawl = _split_crawl(spark, odd)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = spark.readStream.schema(CRAWL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{d}/crawl_pages.parquet")
    for _ in range(2):  # the second run is a restart and finds nothing new
        land_new_pages(src, f"{out}/land", f"{out}/cp", seed_no=9).awaitTermination()
    landed = spark.read.schema(CRAWL_SCHEMA).parquet(f"{out}/land")
    expected = successful_since(crawl, 9, 0)
    assert landed.count() == expected.count() > 0
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_stream_term_points_equal_batch_counts(spark, odd):
    d, crawl = _split_crawl(spark, odd)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lex = read_table(spark, odd, "morph_lexicon")
    ud = read_table(spark, odd, "user_dictionary")
    src = spark.readStream.schema(CRAWL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{d}/crawl_pages.parquet")
    stream_term_points(src, lex, ud, f"{out}/points", f"{out}/cp", seed_no=9).awaitTermination()
    # replay the last batch: drop its commit marker and run again
    shutil.rmtree(f"{out}/cp/commits", ignore_errors=True)
    stream_term_points(src, lex, ud, f"{out}/points", f"{out}/cp", seed_no=9).awaitTermination()
    got = {(r.time, r.term): r.tf for r in summed_term_points(spark, f"{out}/points").collect()}
    pages = crawl.where((F.col("seed_no") == 9) & (F.col("status") == "SUCC") & F.col("reg_date").isNotNull())
    pages = pages.withColumn("btime", F.timestamp_seconds(F.floor(F.unix_seconds("reg_date") / 10) * 10))
    toks = noun_tokens(tag_pages(pages, lex, ud, carry=("btime",)))
    exp = {(r.btime, r.morph): r["count"] for r in toks.groupBy("btime", "morph").count().collect()}
    assert got == exp and len(exp) > 0


def test_line_stream_from_text_folder_counts_words_per_window(spark):
    from wordmill.streaming.sources import line_stream
    from wordmill.streaming.word_count import run_word_count

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ["a b  a", "", "B a", " c"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{d}/in")
    stream = line_stream(spark, "text", path=f"{d}/in").withColumn(
        "ts", F.lit("2024-01-01 00:00:07").cast("timestamp")
    )
    run_word_count(stream, f"{d}/out", f"{d}/cp").awaitTermination()
    got = {(r.word, r["count"]) for r in spark.read.parquet(f"{d}/out").collect()}
    assert got == {("a", 3), ("b", 1), ("B", 1), ("c", 1)}
    starts = {str(r.window_start) for r in spark.read.parquet(f"{d}/out").collect()}
    assert starts == {"2024-01-01 00:00:00"}


def test_word_count_refuses_a_folder_it_did_not_write(spark):
    import pytest

    from wordmill.streaming.sources import line_stream
    from wordmill.streaming.word_count import run_word_count

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("a b",)], "value string").write.text(f"{d}/in")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{d}/taken")
    stream = line_stream(spark, "text", path=f"{d}/in").withColumn("ts", F.current_timestamp())
    with pytest.raises(FileExistsError):
        run_word_count(stream, f"{d}/taken", f"{d}/cp")
    assert spark.read.parquet(f"{d}/taken").count() == 1
    # a restart with its own checkpoint may replace its own output
    run_word_count(stream, f"{d}/out", f"{d}/cp2").awaitTermination()
    run_word_count(stream, f"{d}/out", f"{d}/cp2").awaitTermination()
    assert {r.word for r in spark.read.parquet(f"{d}/out").collect()} == {"a", "b"}


def test_jobs_rerun_on_the_same_output_take_only_new_pages(spark, tmp_path):
    source = spark.read.parquet(f"{data_dir('sf0.01')}/crawl_pages.parquet").where("seed_no = 9")
    for table in ("morph_lexicon", "user_dictionary"):
        spark.read.parquet(f"{data_dir('sf0.01')}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    middle = source.approxQuantile("crawl_no", [0.5], 0.0)[0]
    pages, landing, points = f"{tmp_path}/crawl_pages.parquet", f"{tmp_path}/landing", f"{tmp_path}/points"
    assert middle and source.where(f"crawl_no > {middle}").count()
    for half in (f"crawl_no <= {middle}", f"crawl_no > {middle}"):
        source.where(half).write.mode("append").parquet(pages)
        landed = stream_jobs.ingest_new_pages(spark, str(tmp_path), landing_path=landing)
        counted = stream_jobs.stream_feed_term_points(spark, str(tmp_path), points_path=points)
    assert landed.count() == landed.select("crawl_no").distinct().count() == source.where("status = 'SUCC'").count()
    fresh = stream_jobs.stream_feed_term_points(spark, str(tmp_path))
    assert sorted(counted.collect()) == sorted(fresh.collect())
    assert stream_jobs.stream_feed_term_points(spark, str(tmp_path), seed_no=-1).count() == 0


def test_trends_of_a_store_that_grows_equal_those_of_all_pages(spark, tmp_path):
    source = spark.read.parquet(f"{data_dir('odd')}/crawl_pages.parquet")
    lex, user = (read_table(spark, data_dir("odd"), t) for t in ("morph_lexicon", "user_dictionary"))
    lex.write.parquet(f"{tmp_path}/morph_lexicon.parquet")
    user.write.parquet(f"{tmp_path}/user_dictionary.parquet")
    for rest in (0, 1):
        source.where(F.col("crawl_no") % 2 == rest).write.mode("append").parquet(f"{tmp_path}/crawl_pages.parquet")
        got = stream_jobs.streamed_term_trends(spark, str(tmp_path), points_path=f"{tmp_path}/points", max_files_per_trigger=1)
    # the last batch ran but its end was not noted: a restart runs it again
    last = max(int(p.name) for p in (tmp_path / "points_progress/commits").iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (tmp_path / "points_progress/commits" / name).unlink()
    got = stream_jobs.streamed_term_trends(spark, str(tmp_path), points_path=f"{tmp_path}/points")
    pages = source.where("status = 'SUCC' AND reg_date IS NOT NULL")
    nouns = noun_tokens(tag_pages(pages, lex, user, carry=("seed_no", "reg_date"))).select("seed_no", "reg_date", "morph").collect()
    totals = {}
    for r in nouns:
        window = int(r.reg_date.timestamp()) // 10800
        totals.setdefault(window, {}).setdefault((r.morph, str(r.seed_no)), []).append(1)
    exp = set()
    for window, own in totals.items():
        best = sorted((-len(v), *k) for k, v in own.items())[:10]
        exp |= {((window + 1) * 10800, rank + 1, term, feed, -c) for rank, (c, term, feed) in enumerate(best)}
    assert {(int(r.window_end.timestamp()), *r[1:]) for r in got.collect()} == exp and exp


def test_each_file_of_the_feed_folders_counts_once(spark, tmp_path):
    def add(feed, name, text):
        folder = tmp_path / f"in/seed_no={feed}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())

    def counts():
        df = stream_jobs.text_folder_word_counts(spark, str(tmp_path / "in"), str(tmp_path / "counts"), max_files_per_trigger=1)
        return {tuple(r) for r in df.collect()}

    add(3, "a.txt", "a b  a\r\nB\ta\ra \u00a0\n")
    add(9, "a.txt", "a\na\n\n")
    first = {(3, "a", 3), (3, "b", 1), (3, "B\ta", 1), (3, "\u00a0", 1), (9, "a", 2)}
    assert counts() == first
    assert counts() == first
    add(9, "b.txt", "a c")
    add(11, "b.txt", "  ")
    assert counts() == {*first - {(9, "a", 2)}, (9, "a", 3), (9, "c", 1)}


def test_large_word_counts_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    from functools import partial

    from wordmill.operators.parallel import dealt_for_grouping
    from wordmill.streaming import word_count
    from wordmill.streaming.sources import line_stream

    monkeypatch.setattr(word_count, "dealt_for_grouping", partial(dealt_for_grouping, limit=5))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.txt").write_text("".join(f"a  w{i} a\n" for i in range(60)))
    lines = line_stream(spark, "text", path=str(tmp_path / "in")).selectExpr("1 AS k", "value")
    word_count.count_words(lines, ["k"], str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    got = word_count.summed_counts(spark, str(tmp_path / "out"), "k int")
    # 61 counts at 5 a task
    assert "hashpartitioning(k#" in (plan := got._jdf.queryExecution().executedPlan().toString()) and ", 13), REPARTITION_BY_NUM" in plan
    assert plan.count("Exchange") == 1
    assert {r.word: r["count"] for r in got.collect()} == {"a": 120} | {f"w{i}": 1 for i in range(60)}
