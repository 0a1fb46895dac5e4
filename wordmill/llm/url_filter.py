"""Judging page addresses by listed addresses and host rules.

Rules are few; each page looks for the longest one that fits its address.
Listed pages may be very many and are kept by canonical address.  A blocked
Bloom filter (each address sets its bits within one 64-bit word) lets through
the pages that may be listed; those go to an exact hash join that removes the
false positives.  All other pages never leave their task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators.parallel import splittable
from wordmill.sources.tables import read_table

#: 64-bit words in the filter, half a megabyte.  It stays sharp up to some 500,000 addresses; longer lists
#: let more false positives through to the join, unless the filter is made larger.
FILTER_WORDS = 1 << 16
#: Bits a key sets in its word.
KEY_BITS = 4

#: Rules as (verdict, host, start of path); a rule holds for the host and all its subdomains.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Query parameters that say where a visitor came from, not what the page shows.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"
#: Labels in front of a host that name another view of the same site.
VIEWS = r"^(www|m|amp)\."

#: Words between dots and hyphens of a host name that mark advertising, gambling, adult and spam sites.
FLAGGED_HOST_WORDS = ["ads", "adult", "bets", "betting", "casino", "doubleclick", "pills", "porn", "spam", "tracker", "viagra", "xxx"]


def host_of(url: str) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    return F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: str) -> Column:
    """Host without view labels, path without closing slashes, and the query without tracking parameters in sorted order."""
    query = F.split(F.regexp_extract(F.col(url), r"^[^?#]*\?([^#]*)", 1), "&")
    shown = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    address = F.concat(F.regexp_replace(host_of(url), VIEWS, ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host_of(url) != "", F.concat(address, F.when(shown != "", F.concat(F.lit("?"), shown)).otherwise("")))


def _word(key: Column, n_words: int = FILTER_WORDS) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), key), F.lit(n_words)).cast("int")


def _bits(key: Column) -> Column:
    h = F.xxhash64(F.lit("bits"), key)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(KEY_BITS)]
    out = bits[0]
    for b in bits[1:]:
        out = out.bitwiseOR(b)
    return out


def bloom_filter(keys: DataFrame, key: str = "key", n_words: int = FILTER_WORDS) -> DataFrame:
    """One row, one array of ``n_words`` longs: the blocked Bloom filter of ``keys``."""
    words = keys.groupBy(_word(F.col(key), n_words).alias("word")).agg(F.bit_or(_bits(F.col(key))).alias("bits"))
    every = keys.sparkSession.range(n_words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    full = words.union(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return full.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, url: str = "url", n_words: int = FILTER_WORDS) -> DataFrame:
    """``pages`` with host, path, rule, listed and verdict.

    ``rules`` (verdict, host, start) goes to every task, so it should have no
    more than some thousand rows; ``listed`` has a column ``address`` of
    canonical addresses and any number of rows.  The longest fitting rule
    decides, of equal ones that which blocks; without one, listed addresses
    are blocked and all others allowed.  Columns of ``pages`` that have one of
    the five names are replaced.  Null or malformed addresses fit no rule and
    are not listed.  ``n_words`` is the size of the filter in 64-bit words.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "listed", "verdict")]
    key = F.concat("host", "start")
    longest_first = F.array_sort(F.collect_list(F.struct((-F.length(key)).alias("n"), (F.col("verdict") != "block").alias("allows"), "verdict", "host", "start", key.alias("key"))))
    every_rule = rules.agg(longest_first.alias("rules")).scalar()
    host, path = host_of(url), path_of(url)
    fits = F.filter("_rules", lambda r: F.concat(F.lit("."), host).endswith(F.concat(F.lit("."), r["host"])) & path.startswith(r["start"]))

    addresses = listed.select("address").filter("address is not null").distinct()
    words = bloom_filter(addresses, "address", n_words).scalar()
    own = canonical(url)
    may_be_listed = F.coalesce(F.get(words, _word(own, n_words)).bitwiseAND(_bits(own)) == _bits(own), F.lit(False))

    def judged(some: DataFrame, is_listed: Column) -> DataFrame:
        rule = F.get(fits, F.lit(0))
        verdict = F.coalesce(rule["verdict"], F.when(is_listed, "block").otherwise("allow"))
        return some.withColumn("_rules", every_rule).select(*kept, host.alias("host"), path.alias("path"), rule["key"].alias("rule"), is_listed.alias("listed"), verdict.alias("verdict"))

    hits = pages.select(*kept, own.alias("_own")).filter(may_be_listed)
    hits = hits.join(splittable(addresses), F.col("_own") == F.col("address"), "left")
    return judged(pages.filter(~may_be_listed), F.lit(False)).union(judged(hits, F.col("address").isNotNull()))


def flagged_addresses(pages: DataFrame, url: str = "url") -> DataFrame:
    """Canonical addresses of pages on hosts that have a flagged word in their name: rows (address)."""
    words = F.split(host_of(url), "[.-]")
    flagged = F.arrays_overlap(words, F.array(*[F.lit(w) for w in FLAGGED_HOST_WORDS]))
    return pages.filter(flagged).select(canonical(url).alias("address")).distinct()


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the host rules, and by the list of flagged addresses where no rule fits."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(RULES, "verdict string, host string, start string")
    judged = judge_urls(pages.select("page_id", "url"), rules, flagged_addresses(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "listed")
