"""Quality rules learned as a decision list over text statistics.

The statistics of every text are plain Spark expressions.  Rules are learned
from labelled statistics by sequential covering: a rule grows by the
threshold condition that best sets rejected texts apart, is pruned on rows
it was not grown on, and what it covers is set aside before the next rule.
The list becomes one ordered ``CASE WHEN`` expression, readable as text and
free of user functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.common import BLANKS, WORD, documents, shared_copy, whole, word_count
from wordmill.sources.tables import read_table

#: Labelled texts that rules are learned from; rules change little beyond some thousands.
TRAINING_ROWS = 20_000
#: Thresholds tried per statistic: its quantiles.
THRESHOLDS = 32

#: What rules may test, from the counts of ``text_counts``.
STATISTICS = {
    "n_words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclaims_per_word": "n_exclaims / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclaims", "n_capitals"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used and wherever the planner moves it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(text: Column) -> Column:
    """Words in any window of three words that occurs twice or more in a text, windows told apart by 64-bit hashes."""

    def windows(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(placed: Column) -> Column:
        # equal windows are neighbours in ``placed``; the words they cover are counted once each
        twice = F.zip_with(placed, F.slice(placed, 2, F.size(placed)), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
        starts = F.array_distinct(F.flatten(F.filter(twice, lambda p: p.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_with(placed, covered))

    words = F.transform(F.split(F.btrim(text, F.lit(BLANKS)), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    return _with(_with(words, windows), count)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` (bigint) for each whole text; null counts as empty.

    Columns of ``docs`` with one of these names are replaced.
    """
    body = whole(text)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": word_count(text),
        "word_chars": F.length(body) - F.regexp_count(body, F.lit(r"[\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": _repeated_words(body),
        "n_exclaims": F.regexp_count(body, F.lit("!")),
        "n_capitals": F.regexp_count(body, F.lit("[A-Z]")),
    }
    return docs.select(*[c for c in docs.columns if c not in COUNTS], *[v.cast("long").alias(n) for n, v in counts.items()])


def base_failed() -> Column:
    """Texts too short to judge, or with more than half their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule])


def verdict(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that rejects a text, or null: an ordered conditional expression."""
    out = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(holds(rule), F.lit(n)).otherwise(out)
    return out


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> Rule:
    """Adds the condition of highest information gain until no accepted text is covered."""
    names, rule = list(cuts), ()
    while len(rule) < most:
        inside = rows.filter(holds(rule)) if rule else rows
        bins = inside.select("bad", F.posexplode("bins").alias("s", "bin")).groupBy("s", "bin").agg(
            F.sum(F.col("bad").cast("int")).alias("bad"), F.count("*").alias("n")
        )
        table = {(r.s, r.bin): (r.bad, r.n) for r in bins.collect()}  # statistics x thresholds rows at most
        bad, n = (sum(v[i] for (s, _), v in table.items() if s == 0) for i in (0, 1))
        if not bad or bad == n:
            break
        best, condition = 1e-9, None
        for s, name in enumerate(names):
            low_bad = low_n = 0
            for b, cut in enumerate(cuts[name]):
                low_bad, low_n = (x + y for x, y in zip((low_bad, low_n), table.get((s, b), (0, 0)), strict=True))
                for above, p, t in ((True, bad - low_bad, n - low_n), (False, low_bad, low_n)):
                    gain = p * (math.log2(p / t) - math.log2(bad / n)) if p else 0
                    if gain > best:
                        best, condition = gain, Condition(name, above, cut)
        if condition is None:
            break
        rule += (condition,)
    return rule


def _cuts_below(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>"), lambda c: c < value))


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.9, thresholds: int = THRESHOLDS
) -> list[Rule]:
    """Rules that reject bad texts, in the order in which they apply.

    ``labelled`` has ``COUNTS``, a boolean ``bad`` and a bigint ``part`` that
    deals rows out: two thirds grow rules, one third prunes them.  A rule
    must reach ``min_precision`` on the pruning rows.  No bad rows, no
    accepted rows or no rows at all give no rules.
    """
    rows = labelled.filter("bad is not null")
    quantiles = [i / thresholds for i in range(1, thresholds)]
    found = rows.select(*[F.percentile_approx(F.expr(e), F.lit(quantiles), F.lit(10_000)).alias(n) for n, e in STATISTICS.items()]).first()
    bad_found = rows.filter("bad").select(*[F.percentile_approx(F.expr(e), F.lit(quantiles), F.lit(10_000)).alias(n) for n, e in STATISTICS.items()]).first()
    cuts = {n: sorted({*(found[n] or []), *(bad_found[n] or [])}) for n in STATISTICS}
    bins = [_cuts_below(F.expr(e), cuts[n]) for n, e in STATISTICS.items()]
    rows = shared_copy(rows.select("*", F.array(*bins).alias("bins"), (F.pmod("part", F.lit(3)) < 2).alias("grows")))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _grow(rows.filter("grows"), cuts, max_conditions)
        if not rule:
            break
        heads = [rule[: k + 1] for k in range(len(rule))]
        sums = rows.filter("not grows").agg(
            *[F.sum((holds(h) & F.col("bad")).cast("int")).alias(f"bad{k}") for k, h in enumerate(heads)],
            *[F.sum(holds(h).cast("int")).alias(f"n{k}") for k, h in enumerate(heads)],
        ).first()
        worth = [((sums[f"bad{k}"] or 0) / max(sums[f"n{k}"] or 0, 1), sums[f"bad{k}"] or 0) for k in range(len(heads))]
        fit = [k for k, (precision, _) in enumerate(worth) if precision >= min_precision]
        if not fit:
            break
        rule = heads[max(fit, key=lambda k: (2 * worth[k][0] - 1) * worth[k][1])]
        rules.append(rule)
        rows = rows.filter(~holds(rule))
    return rules


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, drawn by a hash of their ids, with ``bad`` and ``part``."""
    drawn = labels.filter("doc_id is not null and quality is not null").select(
        F.col("doc_id").alias("_id"), (F.col("quality") == 0).alias("bad"), F.xxhash64(F.lit("rules"), "doc_id").alias("part")
    )
    drawn = drawn.orderBy("part", "_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).drop("_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document: fixed limits first, then the learned rules."""
    docs = documents(spark, data_dir)
    sample = text_counts(labelled_sample(docs, read_table(spark, data_dir, "labels")))
    rules = learn_rules(shared_copy(sample.select("bad", "part", *COUNTS)).filter(~base_failed()))
    judged = text_counts(docs.select("doc_id", "text")).withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
    texts = F.array(*[F.lit(" and ".join(map(str, r))) for r in rules]) if rules else F.array().cast("array<string>")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"),
        F.when(~F.col("base_failed"), F.get(texts, F.col("rule") - 1)).alias("rejected_by"),
    )
