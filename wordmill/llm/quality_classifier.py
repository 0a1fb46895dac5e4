"""A quality score learned from trusted good texts and unlabelled web texts.

No text needs to be known as bad: the loss on bad texts is what the
unlabelled texts cost less what their share of good ones (the class prior)
accounts for, and that difference is kept from going below zero
(non-negative unbiased risk).  The score is a logistic function of a text's
statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.common import documents
from wordmill.sources.tables import read_table

#: Trusted and unlabelled texts drawn for training, each; the score of all others is only applied.
TRAINING_ROWS = 8_000
#: Scores from here on count as good.
GOOD_FROM = 0.3

_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "marks": b"#*$%&<>",
    "bars": b"|",
    "exclaims": b"!",
    "stops": b".,;:?",
}
_CLASS_OF = np.full(256, len(_CLASSES), dtype=np.intp)
for _n, _members in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_members)] = _n


def text_features(text: str | None) -> list[float]:
    """Shares of character classes, repeated words and lines, and lengths of a whole text; zeros without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * (len(_CLASSES) + 5)
    letters = sum(map(len, words))
    classes = np.bincount(_CLASS_OF, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=len(_CLASSES))
    lines = [x for x in data.split(b"\n") if x.strip()]
    twice = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [
        *np.sqrt(classes[: len(_CLASSES)] / letters).tolist(),
        (twice / len(words)) ** 0.5,
        1 - len(set(lines)) / len(lines),
        len(set(words)) / len(words) ** 0.9,
        letters / len(words) / 10,
        float(np.log10(len(words))),
    ]


def feature_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    return features(text)


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.spread, -25, 25)
        return np.hstack([x, np.ones((len(x), 1))])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(features) @ self.weights, -50, 50)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.03, decay: float = 1e-4) -> QualityModel:
    """Minimises the non-negative unbiased risk by full-batch Adam.

    The loss of a text is the score of the wrong class, which no outlier can dominate.

    ``prior`` is the share of good texts among the unlabelled ones.  Without
    good or without unlabelled rows every text scores ``prior``.
    """
    width = max(good.shape[1] if good.ndim == 2 else 0, unlabelled.shape[1] if unlabelled.ndim == 2 else 0, len(text_features(None)))
    if not len(good) or not len(unlabelled):
        weights = np.zeros(width + 1)
        weights[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
        return QualityModel(np.zeros(width), np.ones(width), weights, prior)
    mean, spread = good.mean(axis=0), np.maximum(good.std(axis=0), 0.05)
    model = QualityModel(mean, spread, np.zeros(width + 1), prior)
    p, u = model.inputs(good), model.inputs(unlabelled)
    w, m, v = np.zeros(p.shape[1]), 0.0, 0.0
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for t in range(1, steps + 1):
        sp, su = sigmoid(p @ w), sigmoid(u @ w)
        slope_p, slope_u = p.T @ (sp * (1 - sp)) / len(p), u.T @ (su * (1 - su)) / len(u)
        bad_risk, bad_slope = su.mean() - prior * sp.mean(), slope_u - prior * slope_p
        slope = bad_slope - prior * slope_p if bad_risk >= 0 else -bad_slope
        slope = slope + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return QualityModel(mean, spread, w, prior)


def good_share(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled ones, estimated without any text known as bad.

    Of the texts that a first model finds best, the unlabelled ones are nearly
    all good.  So the share of unlabelled texts above a score, over the share
    of good texts above it, comes down to the class prior where the scores
    separate best.  Half of the rows fit that model, the others are counted.
    """
    if min(len(good), len(unlabelled)) < 4:
        return 0.5
    model = fit_positive_unlabelled(good[::2], unlabelled[::2], 0.5)
    p, u = model.score(good[1::2]), model.score(unlabelled[1::2])
    cuts = np.quantile(p, np.arange(0.02, 0.51, 0.02))
    return float(np.clip(min((u >= t).mean() / (p >= t).mean() for t in cuts), 0.01, 0.99))


def held_out(doc_id: str) -> Column:
    """One document in five, by the CRC-32 of its id as text; labels of these are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fits on at most ``rows`` good and ``rows`` unlabelled documents outside the held-out fifth.

    The class prior is estimated from these two groups, see :func:`good_share`.
    """
    known = labels.filter("doc_id is not null and quality is not null").filter(~held_out("doc_id"))
    drawn = lambda ids, salt: ids.orderBy(F.xxhash64(F.lit(salt), "_id"), "_id").limit(rows)
    good = drawn(known.filter("quality = 1").select(F.col("doc_id").alias("_id")), "good").withColumn("good", F.lit(True))
    web = docs.filter("doc_id is not null").filter(~held_out("doc_id")).select(F.col("doc_id").alias("_id"))
    web = drawn(web, "web").withColumn("good", F.lit(False))
    chosen = docs.select("doc_id", "text").join(F.broadcast(good.union(web)), F.col("doc_id") == F.col("_id"))
    table = chosen.select("_id", "good", feature_column(F.col("text")).alias("features")).toPandas()
    # neighbouring ids may come from one crawl: an order by hash deals them to both halves alike
    table = table.iloc[np.argsort(pd.util.hash_array(table.pop("_id").to_numpy()), kind="stable")]
    part = lambda flag: np.array(table.features[table.good == flag].tolist(), dtype=float)
    good, web = part(True), part(False)
    return fit_positive_unlabelled(good, web, good_share(good, web))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance from 0 to 1 that a whole text is good; null and empty texts are scored as texts without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([text_features(t) for t in texts], dtype=float)
            yield pd.Series(model.score(rows) if len(rows) else [], dtype="float64")

    return score.asNondeterministic()(text)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", good_from: float = GOOD_FROM) -> DataFrame:
    """``docs`` without the documents that score below ``good_from``."""
    return docs.filter(quality_score(F.col(text), model) >= good_from)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score and prediction."""
    docs = documents(spark, data_dir)
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
