"""Model jobs: k-means, LDA, Word2Vec, document vectors and ALS recommendation."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import clustering as cl
from wordmill.operators import embeddings as emb
from wordmill.operators import recommend as rec
from wordmill.operators import similarity as sim
from wordmill.operators import topics
from wordmill.operators.tagging import page_token_arrays
from wordmill.plans.common import crawl, page_noun_tokens, page_tokens
from wordmill.plans.vector_jobs import topic_words, vectors
from wordmill.session import work_dir
from wordmill.sources.tables import read_table


# ---- k-means -------------------------------------------------------------------------


def kmeans_word_clusters(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1, max_iter: int = 20, tol: float = 1e-4
) -> DataFrame:
    """Cluster the stored word vectors with k-means: ``(word, cluster)``."""
    result = cl.kmeans_fit(vectors(spark, data_dir), "word", "vector", k, seed, max_iter, tol)
    return result.assignments.select("word", "cluster")


def kmeans_word_centres(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1, max_iter: int = 20, tol: float = 1e-4
) -> DataFrame:
    """The k centres of the word-vector k-means, their sizes and the mean silhouette."""
    return cl.cluster_report(cl.kmeans_fit(vectors(spark, data_dir), "word", "vector", k, seed, max_iter, tol))


def _page_vectors(spark, data_dir):
    v = vectors(spark, data_dir)
    dim = v.agg(F.max(F.size("vector"))).first()[0] or 0
    toks = page_tokens(spark, data_dir).select("crawl_no", "morph")
    return emb.document_vectors(toks, v, crawl(spark, data_dir), "crawl_no", int(dim))


def page_document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as the average of its morphemes' stored word vectors."""
    return _page_vectors(spark, data_dir)


def page_vector_centres(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1, max_iter: int = 20, tol: float = 1e-4
) -> DataFrame:
    """The k centres of the page-vector k-means, their sizes and the mean silhouette."""
    return cl.cluster_report(
        cl.kmeans_fit(_page_vectors(spark, data_dir), "crawl_no", "vector", k, seed, max_iter, tol)
    )


def page_vector_clusters(
    spark: SparkSession, data_dir: str, k: int = 2, seed: int = 1, max_iter: int = 20, tol: float = 1e-4
) -> DataFrame:
    """Pages clustered by their averaged word vectors: ``(crawl_no, cluster)``."""
    result = cl.kmeans_fit(_page_vectors(spark, data_dir), "crawl_no", "vector", k, seed, max_iter, tol)
    return result.assignments.select("crawl_no", "cluster")


# ---- LDA -----------------------------------------------------------------------------


def _noun_counts(spark, data_dir, vocab_size: int | None = None):
    """Count vectors over all nouns, or over the ``vocab_size`` most frequent ones."""
    pages = crawl(spark, data_dir)
    nouns = page_token_arrays(pages.select("crawl_no"), page_noun_tokens(spark, data_dir), F.col("morph"))
    # a page without nouns has no topic mixture; it is left out of fit and output
    nouns = nouns.where(F.size("values") > 0)
    if vocab_size is None:
        vocab_size = max(1, nouns.select(F.explode("values").alias("noun")).distinct().count())
    cv = CountVectorizer(inputCol="values", outputCol="features", vocabSize=vocab_size).fit(nouns)
    counts = cv.transform(nouns).select("crawl_no", "features")
    vocab = spark.createDataFrame(list(enumerate(cv.vocabulary)), "term_index int, term string")
    return counts, vocab


def _lda(spark, data_dir, k, max_iter, seed):
    counts, vocab = _noun_counts(spark, data_dir)
    return cl.lda_fit(counts, k, max_iter, seed), counts, vocab


def lda_page_topics(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 10, seed: int = 1) -> DataFrame:
    """Ten-topic model on page noun counts; each page's topic mixture."""
    model, counts, _ = _lda(spark, data_dir, k, max_iter, seed)
    return cl.lda_document_topics(model, counts, "crawl_no")


def lda_topic_terms(
    spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 10, seed: int = 1, n: int = 3
) -> DataFrame:
    """The n heaviest nouns of each fitted topic."""
    model, _, vocab = _lda(spark, data_dir, k, max_iter, seed)
    return cl.lda_topic_terms(model, vocab, n)


def lda_likelihood_bounds(
    spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 10, seed: int = 1
) -> DataFrame:
    """Log-likelihood lower bound and log-perplexity upper bound over the pages."""
    model, counts, _ = _lda(spark, data_dir, k, max_iter, seed)
    return cl.lda_bounds(model, counts)


# ---- Word2Vec ------------------------------------------------------------------------


def _feed_sentences(spark, data_dir, seed_no):
    pages = crawl(spark, data_dir).where(F.col("seed_no") == seed_no)
    toks = page_tokens(spark, data_dir, pages=pages)
    arrays = page_token_arrays(pages.select("crawl_no"), toks, F.col("morph"))
    # training reads the sentences more than once
    return arrays.where(F.size("values") > 0).checkpoint()


def feed_word_vector_model(
    spark: SparkSession,
    data_dir: str,
    seed_no: int = 9,
    seed: int = 1,
    model_path: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Train word vectors on one feed's morphemes, save, reload, list the vocabulary.

    A feed without a morpheme that occurs 8 times gives an empty list and no model.
    """
    sentences = _feed_sentences(spark, data_dir, seed_no)
    if not emb.has_vocabulary(sentences, "values"):
        return spark.createDataFrame([], "word string, vector array<double>")
    model = emb.word2vec_train(sentences, "values", seed=seed, num_partitions=num_partitions)
    path = model_path or work_dir(spark, "word2vec")
    model.save(path)
    reloaded = Word2VecModel.load(path)
    return emb.model_vectors(reloaded)


def trained_topic_lexicon(
    spark: SparkSession,
    data_dir: str,
    seed_no: int = 9,
    seed: int = 1,
    n: int = 200,
    grp_ts: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """End to end: train vectors on a feed, then weight each topic's neighbours.

    A feed without a morpheme that occurs 8 times gives no rows.
    """
    sentences = _feed_sentences(spark, data_dir, seed_no)
    if emb.has_vocabulary(sentences, "values"):
        v = emb.model_vectors(emb.word2vec_train(sentences, "values", seed=seed, num_partitions=num_partitions))
    else:
        v = spark.createDataFrame([], "word string, vector array<double>")
    queries = sim.query_set(v, topic_words(spark, data_dir), "topic")
    scored = sim.score_against_queries(v, queries)
    stamp = grp_ts if grp_ts is not None else int(time.time() * 1000)
    return topics.topic_term_weights(sim.top_neighbours(scored, n), stamp)


# ---- ALS -----------------------------------------------------------------------------


def _ratings(spark, data_dir):
    return rec.valid_ratings(read_table(spark, data_dir, "movie_ratings"))


def ratings_train_test_split(
    spark: SparkSession, data_dir: str, weights: tuple[float, float] = (0.8, 0.2), seed: int = 0
) -> DataFrame:
    """Valid ratings, each on a reproducible 'train' or 'test' side."""
    return rec.split_sides(_ratings(spark, data_dir), rec.RATING_COLUMNS, weights, seed)


def _split_fit(spark, data_dir, seed, split_seed=0):
    sides = ratings_train_test_split(spark, data_dir, seed=split_seed)
    train = sides.where(F.col("side") == "train").drop("side")
    test = sides.where(F.col("side") == "test").drop("side")
    model = rec.als_fit(train, rank=10, max_iter=5, reg=0.01, seed=seed)
    return model, train, test


def factor_pair_predictions(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Predicted ratings for held-out pairs whose user and movie were trained on."""
    model, _, test = _split_fit(spark, data_dir, seed)
    pred = rec.predict_pairs(model, test)
    return pred.select("user_id", "movie_id", "rating", F.col("prediction").cast("float"))


def movie_factor_holdout_rmse(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Fit on the training side, score the held-out side: counts and RMSE."""
    model, train, test = _split_fit(spark, data_dir, seed)
    pred = rec.predict_pairs(model, test)
    scored = pred.agg(
        F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(rec.squared_error(pred))).alias("rmse")
    )
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    n_test = test.agg(F.count(F.lit(1)).alias("n_test"))
    row = n_train.first()["n_train"], n_test.first()["n_test"], scored.first()
    return spark.createDataFrame(
        [(row[0], row[1], row[2]["n_scored"], row[2]["rmse"])],
        "n_train long, n_test long, n_scored long, rmse double",
    )


def movie_top_items_per_user(spark: SparkSession, data_dir: str, seed: int = 1, n: int = 10) -> DataFrame:
    """Top n movies for every training user; rated movies are not excluded."""
    model, _, _ = _split_fit(spark, data_dir, seed)
    return rec.recommend_items(model, n)


def movie_top_users_per_item(spark: SparkSession, data_dir: str, seed: int = 1, n: int = 10) -> DataFrame:
    """Top n users for every training movie."""
    model, _, _ = _split_fit(spark, data_dir, seed)
    return rec.recommend_users(model, n)


def subset_recommendations(
    spark: SparkSession, data_dir: str, seed: int = 1, n: int = 10, subset: int = 3
) -> DataFrame:
    """Top n for the ``subset`` smallest training users and movies."""
    model, train, _ = _split_fit(spark, data_dir, seed)
    users = train.select("user_id").distinct().orderBy("user_id").limit(subset)
    items = train.select("movie_id").distinct().orderBy("movie_id").limit(subset)
    u = rec.recommend_items(model, n, users).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "rank", F.col("movie_id").alias("other_id"), "score"
    )
    m = rec.recommend_users(model, n, items).select(
        F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "rank", F.col("user_id").alias("other_id"), "score"
    )
    return u.unionByName(m)


def movie_factor_training_mse(
    spark: SparkSession, data_dir: str, seed: int = 1, model_root: str | None = None, run_ts: int | None = None
) -> DataFrame:
    """Fit on all valid ratings, measure training MSE, save under a run stamp and
    check that the reloaded model predicts identically."""
    ratings = _ratings(spark, data_dir)
    model = rec.als_fit(ratings, rank=10, max_iter=10, reg=0.01, seed=seed)
    stamp = run_ts if run_ts is not None else int(time.time() * 1000)
    path = f"{model_root or work_dir(spark, 'als')}/{stamp}"
    model.save(path)
    reloaded = rec.FactorModel.load(spark, path)
    pairs = ratings.select("user_id", "movie_id").distinct()
    a = rec.predict_pairs(model, pairs)
    b = rec.predict_pairs(reloaded, pairs).withColumnRenamed("prediction", "p2")
    differ = a.join(b, ["user_id", "movie_id"], "full_outer").where(
        ~F.col("prediction").eqNullSafe(F.col("p2"))
    )
    if differ.limit(1).count():
        raise RuntimeError("reloaded model predicts differently")
    # each rating row meets the prediction for its (user, movie) pair
    pred = rec.join_predictions(ratings, a)
    return pred.agg(F.count(F.lit(1)).alias("n"), F.avg(rec.squared_error(pred)).alias("mse"))


def movie_factor_tuning(
    spark: SparkSession,
    data_dir: str,
    ranks: tuple[int, ...] = (5, 10, 20),
    regularizations: tuple[float, ...] = (0.01, 0.1),
    folds: int = 3,
    seed: int = 1,
    model_root: str | None = None,
    run_ts: int | None = None,
) -> DataFrame:
    """Choose rank and regularization by cross-validation, then fit the best on all valid ratings and save it.

    One row per setting with its pooled error.  The model lies below
    ``model_root`` under a run stamp; without a scored rating there is none.
    """
    ratings = _ratings(spark, data_dir)
    settings = rec.cross_validate(ratings, ranks, regularizations, folds, seed=seed)
    best = rec.best_setting(settings)
    if best:
        stamp = run_ts if run_ts is not None else int(time.time() * 1000)
        path = f"{(model_root or work_dir(spark, 'tuned_als')).rstrip('/')}/{stamp}"
        rec.als_fit(ratings, rank=best.rank, max_iter=5, reg=best.regularization, seed=seed).save(path)
    n = ratings.count()
    rows = [(s.rank, s.regularization, n, s.n_scored, s.rmse, s is best) for s in settings]
    return spark.createDataFrame(rows, "rank int, regularization double, n_ratings long, n_scored long, rmse double, chosen boolean")


def save_recommender(
    spark: SparkSession, data_dir: str, model_root: str, until: datetime, seed: int = 1, run_ts: int | None = None
) -> str:
    """Fit a recommender on the valid ratings given before ``until`` and save it under a run stamp; returns its path."""
    ratings = _ratings(spark, data_dir).where(F.col("rated_at") < int(until.timestamp()))
    stamp = run_ts if run_ts is not None else int(time.time() * 1000)
    path = f"{model_root.rstrip('/')}/{stamp}"
    rec.als_fit(ratings, rank=10, max_iter=10, reg=0.01, seed=seed).save(path)
    return path


def saved_recommender_daily_error(
    spark: SparkSession, data_dir: str, model_root: str, since: datetime, run_ts: int | None = None
) -> DataFrame:
    """How well a saved recommender predicts the ratings given since, day by day; fits nothing.

    The model is that of run ``run_ts``, or the latest below ``model_root``.
    """
    model = rec.FactorModel.load(spark, rec.saved_model_path(spark, model_root.rstrip("/"), run_ts))
    return rec.daily_error(model, _ratings(spark, data_dir).where(F.col("rated_at") >= int(since.timestamp())))
