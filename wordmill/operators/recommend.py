"""Recommendation with explicit-feedback ALS.

The train/test split hashes each row's values with a seed, so it does not
depend on partitioning or reruns and identical rows land together.
Recommendations use MLlib's blocked top-k; ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.functions.vectors import dot
from wordmill.operators.crawl import number_rows
from wordmill.operators.parallel import splittable
from wordmill.session import ensure_checkpoint_dir, folder_names, path_exists

#: Scores that differ by less than this share may be equal but for rounding.
TIE = 1e-5
#: Users or movies whose best are asked for at once; MLlib deals them to about ten groups of tasks.
RANKED_AT_ONCE = 40_960
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose user, movie and rating are all present."""
    return ratings.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    )


def split_sides(
    df: DataFrame,
    cols: list[str],
    weights: tuple[float, ...] = (0.8, 0.2),
    seed: int = 0,
    names: tuple[str, ...] = ("train", "test"),
) -> DataFrame:
    """Add ``side``: a seeded hash of the row's values against cumulative weights."""
    total = float(sum(weights))
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    side = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        side = (F.when(u < acc, F.lit(name))) if side is None else side.when(u < acc, F.lit(name))
    side = side.otherwise(F.lit(names[-1])) if side is not None else F.lit(names[-1])
    return df.withColumn("side", side)


@dataclass
class FactorModel:
    """A fitted factorisation and the factors by the caller's ids.

    MLlib takes ids of 32 bits, so users and movies are numbered in the order
    of their ids, which may be any long.
    """

    als: ALSModel
    users: DataFrame  # (user_id, user, factors)
    movies: DataFrame  # (movie_id, item, factors)

    def save(self, path: str) -> None:
        self.als.save(f"{path}/als")
        self.users.write.parquet(f"{path}/users")
        self.movies.write.parquet(f"{path}/movies")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        return cls(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/movies"))


def saved_model_path(spark: SparkSession, root: str, run_ts: int | None = None) -> str:
    """Where the recommender of one run lies below ``root``, by default that of the latest finished run.

    Runs are folders named by their stamp.  A model whose saving was cut short
    lacks the mark that Spark leaves with its last part, and is passed over.
    """
    stamps = sorted((int(n) for n in folder_names(spark, root) if n.isdigit()), reverse=True)
    for stamp in stamps if run_ts is None else [run_ts]:
        if path_exists(spark, f"{root}/{stamp}/movies/_SUCCESS"):
            return f"{root}/{stamp}"
    raise FileNotFoundError(f"no finished recommender below {root}" + (f" for run {run_ts}" if run_ts is not None else ""))


def _numbered(ratings: DataFrame, col: str, number: str) -> DataFrame:
    ids = ratings.select(F.col(col).cast("long").alias(col)).distinct().orderBy(col)
    return number_rows(ids, number)


def als_fit(
    ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = 1
) -> FactorModel:
    """Explicit-feedback factorisation; unknown ids are dropped when scoring.

    The factor lineage is checkpointed every 10 iterations into the session's
    checkpoint folder, so a lost executor does not replay the whole fit.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    users, movies = _numbered(ratings, "user_id", "user"), _numbered(ratings, "movie_id", "item")
    data = ratings.join(users, "user_id").join(movies, "movie_id").select("user", "item", F.col("rating").cast("float"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user", itemCol="item", ratingCol="rating").fit(data)
    return FactorModel(
        als,
        users.join(als.userFactors.select(F.col("id").alias("user"), F.col("features").alias("factors")), "user"),
        movies.join(als.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("factors")), "item"),
    )


@dataclass(frozen=True)
class Setting:
    """How well one rank and regularization predicts ratings that it wasn't fitted on."""

    rank: int
    regularization: float
    n_scored: int
    rmse: float | None


def cross_validate(
    ratings: DataFrame, ranks: tuple[int, ...], regs: tuple[float, ...], folds: int = 3, max_iter: int = 5, seed: int = 1, at_once: int = 3
) -> list[Setting]:
    """Score every setting by predicting each fold of valid ratings from the others.

    Ratings of one user and movie share a fold.  Errors are pooled over all
    folds; ratings whose user or movie the other folds don't know aren't scored.
    ``at_once`` fits run at the same time.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id").cast("long"), F.col("movie_id").cast("long")), F.lit(folds))
    rows = ratings.join(_numbered(ratings, "user_id", "user"), "user_id").join(_numbered(ratings, "movie_id", "item"), "movie_id")
    rows = rows.select("user", "item", F.col("rating").cast("float"), fold.alias("fold")).checkpoint()
    filled = [r["fold"] for r in rows.select("fold").distinct().collect()]

    def errors(task: tuple[int, float, int]) -> tuple[int, float]:
        rank, reg, held = task
        als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop")
        pred = als.fit(rows.where(F.col("fold") != held)).transform(rows.where(F.col("fold") == held))
        n, total = pred.agg(F.count(F.lit(1)), F.sum(squared_error(pred))).first()
        return n, total or 0.0

    settings = list(product(ranks, regs))
    tasks = [(*s, held) for s in settings for held in filled] if len(filled) > 1 else []
    with ThreadPool(at_once) as pool:
        parts = dict(zip(tasks, pool.map(inheritable_thread_target(spark)(errors), tasks), strict=True))
    found = []
    for s in settings:
        mine = [parts[(*s, held)] for held in filled if (*s, held) in parts]
        n = sum(p[0] for p in mine)
        found.append(Setting(*s, n, math.sqrt(sum(p[1] for p in mine) / n) if n else None))
    return found


def best_setting(settings: list[Setting]) -> Setting | None:
    """The smallest error; ties go to the smaller rank, then to the larger regularization."""
    scored = [s for s in settings if s.rmse is not None and not math.isnan(s.rmse)]
    return min(scored, key=lambda s: (s.rmse, s.rank, -s.regularization), default=None)


def _score(a: str, b: str) -> Column:
    return dot(F.col(a), F.col(b)).cast("float")


def predict_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (factor dot product); pairs with an unknown id are dropped."""
    known = pairs.join(model.users.select("user_id", F.col("factors").alias("_u")), "user_id").join(
        model.movies.select("movie_id", F.col("factors").alias("_m")), "movie_id"
    )
    return known.select(*pairs.columns, _score("_u", "_m").alias("prediction"))


def daily_error(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """``(day, n_ratings, n_scored, rmse)`` per UTC day of ``ratings``.

    Ratings whose user or movie the model doesn't know count, but aren't scored.
    """
    users = model.users.select("user_id", F.col("factors").alias("_u"))
    movies = model.movies.select("movie_id", F.col("factors").alias("_m"))
    known = ratings.join(splittable(users), "user_id", "left").join(splittable(movies), "movie_id", "left")
    off = F.col("rating") - dot(F.col("_u"), F.col("_m"))
    scored = F.col("_u").isNotNull() & F.col("_m").isNotNull()
    return known.groupBy(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_if(scored).alias("n_scored"), F.sqrt(F.avg(F.when(scored, off * off))).alias("rmse")
    )


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join of rating rows with per-pair predictions on (user_id, movie_id)."""
    return ratings.join(predictions.select("user_id", "movie_id", "prediction"), ["user_id", "movie_id"])


def _top(recs: DataFrame, n: int, whose: DataFrame, others: DataFrame) -> DataFrame:
    """``(id, rank, other, score)``: the n best others of each row of ``recs``, ties by id.

    ``recs`` holds the n + 1 best by MLlib, which breaks ties at will.  Where
    the last two score alike, all others are ranked again.  Rows with equal
    factors, such as those with no rating above 0, are ranked as one.
    ``whose`` and ``others`` are (number, id, factors).
    """
    whose, others = whose.toDF("number", "id", "factors"), others.toDF("other_number", "other", "other_factors")
    found = recs.toDF("number", "best").withColumn("best", F.col("best").cast("array<struct<o:int,s:float>>"))
    last, next_one = F.get("best", F.lit(n - 1))["s"], F.get("best", F.lit(n))["s"]
    tied = F.coalesce(last - next_one <= TIE * F.abs(last), F.lit(False))
    listed = found.filter(~tied).select("number", F.inline("best")).join(others, F.col("o") == F.col("other_number"))
    again = found.filter(tied).select("number").join(whose, "number")
    scored = again.select("factors").distinct().crossJoin(others).select("factors", "other", _score("factors", "other_factors").alias("score"))
    place = F.row_number().over(Window.partitionBy("factors").orderBy(F.col("score").desc(), "other"))
    ranked = scored.withColumn("rank", place).filter(F.col("rank") <= n)
    by_row = F.row_number().over(Window.partitionBy("number").orderBy(F.col("s").desc(), "other"))
    plain = listed.withColumn("rank", by_row).filter(F.col("rank") <= n).join(whose, "number")
    return plain.select("id", "rank", "other", F.col("s").alias("score")).union(again.join(ranked, "factors").select("id", "rank", "other", "score"))


def _best_for_all(factors: DataFrame, number: str, ask: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``ask`` finds for every row of ``factors``, in requests of bounded size.

    MLlib spreads a request over as many tasks as the fit had blocks, however
    many rows it has, so for all rows at once a task would grow with both the
    users and the movies.  Rows are numbered from 1 on without gaps.
    """
    spark, last = factors.sparkSession, factors.count()
    starts = range(1, max(last, 1) + 1, RANKED_AT_ONCE)
    parts = [spark.range(a, min(a + RANKED_AT_ONCE, last + 1)).select(F.col("id").cast("int").alias(number)) for a in starts]
    return reduce(DataFrame.union, [ask(F.broadcast(p)) for p in parts])


def recommend_items(model: FactorModel, n: int = 10, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: top n movies per user (all or a subset)."""
    if users is None:
        recs = _best_for_all(model.als.userFactors, "user", lambda some: model.als.recommendForUserSubset(some, n + 1))
    else:
        recs = model.als.recommendForUserSubset(model.users.join(users, "user_id", "left_semi"), n + 1)
    best = _top(recs, n, model.users.select("user", "user_id", "factors"), model.movies.select("item", "movie_id", "factors"))
    return best.toDF("user_id", "rank", "movie_id", "score")


def recommend_users(model: FactorModel, n: int = 10, items: DataFrame | None = None) -> DataFrame:
    """``(movie_id, rank, user_id, score)``: top n users per movie (all or a subset)."""
    if items is None:
        recs = _best_for_all(model.als.itemFactors, "item", lambda some: model.als.recommendForItemSubset(some, n + 1))
    else:
        recs = model.als.recommendForItemSubset(model.movies.join(items, "movie_id", "left_semi"), n + 1)
    best = _top(recs, n, model.movies.select("item", "movie_id", "factors"), model.users.select("user", "user_id", "factors"))
    return best.toDF("movie_id", "rank", "user_id", "score")


def squared_error(pred: DataFrame) -> F.Column:
    e = F.col("rating").cast("double") - F.col("prediction").cast("double")
    return e * e
