import re

from wordmill.llm import url_filter as u

URLS = [
    "https://www.Example.ORG/es/1", "http://a.example.org/en/12?x=1", "http://example.org/en/2", "http://example.org", "http://org/",
    "http://shop.com/fr/9#top", "http://shop.com/de/9", "http://shop.com/en/9", "http://notorg/", "http://x.net/a/?utm_source=f&b=2&a=1",
    "http://m.x.net/a?a=1&b=2", "http://x.net/a", "no scheme/es/", "", None, "://", "x://y://z/fr/", "http://com/fr/", "http://a..org/x", None,
    "http://x.net/" + "long/" * 5000,
]


def plain(url):
    m = re.match(r"([^:]|:(?!//))*://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (m[2].lower(), m[3]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in u.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_listed_addresses_decide(spark):
    pages = spark.createDataFrame([(i, x, "old") for i, x in enumerate(URLS)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(u.RULES, "verdict string, host string, start string")
    listed = spark.createDataFrame([("x.net/a?a=1&b=2",), ("elsewhere.net/",), (None,), ("example.org/en/2",)], "address string")
    judged = {r.page_id: r for r in u.judge_urls(pages, rules, listed).collect()}
    assert len(judged) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (judged[i].host, judged[i].path, judged[i].rule) == (host, path, rule), url
        assert judged[i].listed == (i in (2, 9, 10))
        assert judged[i].verdict == (verdict or ("block" if i in (9, 10) else "allow"))


def test_filter_holds_every_key_and_few_others(spark):
    keys = spark.range(20000).selectExpr("concat('key', id) key")
    words = [r.words for r in u.bloom_filter(keys).collect()]
    assert len(words) == 1 and len(words[0]) == u.FILTER_WORDS
    hit = lambda k: u.F.get(u.bloom_filter(keys).scalar(), u._word(u.F.col(k))).bitwiseAND(u._bits(u.F.col(k))) == u._bits(u.F.col(k))
    assert keys.filter(hit("key")).count() == 20000
    assert spark.range(20000).selectExpr("concat('other', id) key").filter(hit("key")).count() < 200


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "verdict string, host string, start string")
    listed = spark.createDataFrame([], "address string")
    pages = spark.createDataFrame([(1, "http://x.net/")], "page_id long, url string")
    assert [r.verdict for r in u.judge_urls(pages, rules, listed).collect()] == ["allow"]
    assert u.judge_urls(pages.limit(0), rules, listed).count() == 0
    flagged = spark.createDataFrame([("http://www.free-bets.net/a/",), ("http://alphabets.net/",), (None,)], "url string")
    assert [r.address for r in u.flagged_addresses(flagged).collect()] == ["free-bets.net/a"]


def test_rules_of_any_number_of_lengths(spark):
    rules = spark.createDataFrame([("block" if n % 2 else "allow", "x.net", "/" + "a" * n) for n in range(1100)], "verdict string, host string, start string")
    pages = spark.createDataFrame([(n, "http://www.x.net/" + "a" * n) for n in (0, 7, 1098, 1099, 3000)], "page_id long, url string")
    judged = {r.page_id: (len(r.rule), r.verdict) for r in u.judge_urls(pages, rules, spark.createDataFrame([], "address string")).collect()}
    assert judged == {0: (6, "allow"), 7: (13, "block"), 1098: (1104, "allow"), 1099: (1105, "block"), 3000: (1105, "block")}


def test_registered_verdicts(spark, data_folder):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{data_folder}/pages.parquet").collect()}
    rows = u.page_verdicts(spark, data_folder).collect()
    assert len(rows) == spark.read.parquet(f"{data_folder}/pages.parquet").count()
    for r in rows:
        host, path, rule, verdict = plain(pages[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.listed else "allow"))
