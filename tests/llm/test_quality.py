import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wordmill.llm import quality_classifier as c
from wordmill.llm import quality_rules as r
from wordmill.sources.tables import read_table

TEXTS = [
    None, "", " \t\n", "one", "a b c a b c", "x x x x", "a b\na b\n\n \na b", "# $ <tag> | a|b!", "É é\x0bword\x85joined ",
    "to be or not to be or not to be " * 40, " ".join(f"w{i}" for i in range(9000)) + " w1 w2 w3", "no\r\nno\r\nyes",
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(ch in "#*$%&|<>" for ch in text), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_ones(spark, docs):
    table = docs(list(enumerate(TEXTS))).withColumnRenamed("source", "n_words")
    found = r.text_counts(table).filter("n_repeat_words >= 0").collect()
    assert len(found) == len(TEXTS)
    for row in found:
        assert tuple(row[n] for n in r.COUNTS[:5]) == plain_counts(TEXTS[row.doc_id]), TEXTS[row.doc_id]


def labelled(spark, n=600):
    """Texts are bad if symbols are frequent, or if they are short and in capitals."""
    rng, rows = random.Random(3), []
    for i in range(n):
        words, symbols, capitals = rng.randint(50, 900), rng.choice([0, 0, 0, 5, 400]), rng.choice([0.02, 0.9])
        bad = symbols / words > 0.3 or (words < 300 and capitals > 0.5)
        rows.append((i, bad, words, words * 5, symbols, 0, 0, 0, int(words * 5 * capitals)))
    return spark.createDataFrame(rows, "part long, bad boolean, " + ", ".join(f"{x} long" for x in r.COUNTS))


def test_learned_rules_find_planted_ones(spark):
    rules = r.learn_rules(labelled(spark))
    judged = labelled(spark, 2000).select("bad", r.verdict(rules).isNotNull().alias("rejected")).groupBy("bad", "rejected").count()
    counts = {(x.bad, x.rejected): x["count"] for x in judged.collect()}
    right = counts.get((True, True), 0) + counts.get((False, False), 0)
    assert right / 2000 > 0.95 and 2 <= len(rules) <= 8
    assert {x.statistic for rule in rules for x in rule} <= set(r.STATISTICS)


def test_no_rules_without_both_kinds(spark):
    assert r.learn_rules(labelled(spark).limit(0)) == []
    assert r.learn_rules(labelled(spark).filter("not bad")) == [] == r.learn_rules(labelled(spark).filter("bad"))


def test_positive_unlabelled_fit_separates_held_out_rows():
    rng = np.random.default_rng(1)
    good, bad = (lambda n: rng.normal(0, 1, (n, 11))), (lambda n: rng.normal(0, 1, (n, 11)) + np.eye(11)[rng.integers(0, 3, n)] * 8)
    model = c.fit_positive_unlabelled(good(2000), np.vstack([good(1600), bad(400)]), prior=0.8)
    assert (model.score(good(1000)) >= 0.3).mean() > 0.97 and (model.score(bad(1000)) < 0.3).mean() > 0.9


def test_model_of_few_or_no_rows_scores_every_text(spark, docs):
    table = docs(list(enumerate(TEXTS)))
    for rows in ([], [(1, 1), (3, None), (4, 0), (None, 1)], [(i, 1) for i in range(12)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        model = c.train_quality_model(table, labels)
        scores = [x.s for x in table.select(c.quality_score(table.text, model).alias("s")).collect()]
        assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)
    assert c.keep_good(table, model, good_from=0.0).columns == table.columns
    assert c.keep_good(table.limit(0), model).count() == 0


def test_labels_of_the_held_out_fifth_do_not_matter(spark, docs):
    table = docs([(i, "word " * i) for i in range(60)])
    ids = [x.doc_id for x in table.filter(c.held_out("doc_id")).collect()]
    assert 5 < len(ids) < 20
    models = []
    for q in (0, 1):
        labels = spark.createDataFrame([(i, q if i in ids else i % 2) for i in range(60)], "doc_id long, quality int")
        models.append(c.train_quality_model(table, labels))
    assert np.array_equal(models[0].weights, models[1].weights)


def test_class_prior_needs_no_bad_labels(spark, sf01):
    labels = read_table(spark, sf01, "labels")
    table = read_table(spark, sf01, "documents")
    model = c.train_quality_model(table, labels.filter("quality = 1"))
    scored = table.select("doc_id", (c.quality_score(table.text, model) >= c.GOOD_FROM).alias("kept"))
    kept = {r.quality: r.kept for r in scored.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_good_share_of_a_mixture():
    rng = np.random.default_rng(3)
    good, bad = (lambda n: rng.normal(0, 1, (n, 11))), (lambda n: rng.normal(0, 1, (n, 11)) + np.eye(11)[0] * 6)
    for share in (0.5, 0.9):
        found = c.good_share(good(4000), rng.permutation(np.vstack([good(int(4000 * share)), bad(4000 - int(4000 * share))])))
        assert abs(found - share) < 0.08
