"""Jobs without a SQL statement, checked against plain-Python versions on the odd tables."""

import collections
import math

import pytest
from pyspark.sql import functions as F

import brute
from datadirs import data_dir
from wordmill.plans import model_jobs


@pytest.fixture(scope="module")
def odd_data(spark):
    d = data_dir("odd")
    pages = [tuple(r) for r in spark.read.parquet(f"{d}/crawl_pages.parquet").select(
        "crawl_no", "seed_no", "status", "anchor_text", "page_text", "reg_date").collect()]
    lex_rows = [tuple(r) for r in spark.read.parquet(f"{d}/morph_lexicon.parquet").collect()]
    user_rows = [tuple(r) for r in spark.read.parquet(f"{d}/user_dictionary.parquet").collect()]
    lex, _, _ = brute.dictionaries(lex_rows)
    lex_u, user, phrases = brute.dictionaries(lex_rows, user_rows)
    return d, pages, lex, (lex_u, user, phrases)


def _close(a, b):
    return set(a) == set(b) and all(
        all((abs(x - y) < 1e-9 if isinstance(x, float) else x == y) for x, y in zip(a[k], b[k])) for k in a)


def test_factorisation_beats_the_mean(spark):
    d = data_dir("sf0.01")
    row = model_jobs.movie_factor_holdout_rmse(spark, d).first()
    ratings = model_jobs.ratings_train_test_split(spark, d)
    assert row.n_train + row.n_test == ratings.count() and row.n_scored <= row.n_test
    train = ratings.where("side = 'train'")
    mean = train.agg(F.avg("rating")).first()[0]
    pred = model_jobs.factor_pair_predictions(spark, d)
    base = math.sqrt(pred.agg(F.avg((F.col("rating") - F.lit(mean)) ** 2)).first()[0])
    assert row.rmse < base
    mse = model_jobs.movie_factor_training_mse(spark, d).first()
    var = ratings.agg(F.var_pop("rating")).first()[0]
    assert mse.n == ratings.count() and mse.mse < var
