"""Word-vector jobs: norms, dot products, neighbours, topic lexicons,
centre assignment and silhouette."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import embeddings as emb
from wordmill.operators import similarity as sim
from wordmill.operators import topics
from wordmill.operators.clustering import silhouette
from wordmill.session import work_dir
from wordmill.sources.jdbc import jdbc_append
from wordmill.sources.tables import read_table


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


def topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_words")


def _scored(spark, data_dir):
    v = vectors(spark, data_dir)
    queries = sim.query_set(v, topic_words(spark, data_dir), "topic")
    return v, queries, sim.score_against_queries(v, queries)


def word_vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean length of every stored vector."""
    return sim.vector_norms(vectors(spark, data_dir))


def topic_dot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot product of every topic word's vector with every stored vector."""
    _, _, scored = _scored(spark, data_dir)
    return scored.select(F.col("base_term").alias("topic"), "word", "dot")


def topic_pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine for every pair a < b of distinct topic words."""
    v = vectors(spark, data_dir)
    queries = sim.query_set(v, topic_words(spark, data_dir), "topic")
    return sim.topic_pairs(queries)


def nearest_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most similar other words of each topic word."""
    _, _, scored = _scored(spark, data_dir)
    return sim.top_neighbours(scored, n).select(
        "base_term", "rank", "word", F.col("cosine").alias("similarity")
    )


def neighbour_distance_stats(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Mean, sample variance and std of r = 1 - cosine over each topic's n neighbours."""
    _, _, scored = _scored(spark, data_dir)
    return topics.distance_stats(sim.top_neighbours(scored, n))


def neighbour_euclidean_distances(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Euclidean distance from each topic word to each of its n nearest words."""
    v, queries, scored = _scored(spark, data_dir)
    near = sim.top_neighbours(scored, n).select("base_term", "word")
    return sim.euclidean_to_queries(near, v, queries).select("base_term", "word", "distance")


def topic_term_lexicon(
    spark: SparkSession,
    data_dir: str,
    n: int = 200,
    grp_ts: int | None = None,
    lexicon_path: str | None = None,
    strict: bool = False,
    jdbc_url: str | None = None,
    jdbc_table: str = "TOPIC_LEXICON",
) -> DataFrame:
    """Gaussian-weighted neighbours of every topic, appended in one write under one stamp.

    The lexicon goes to a parquet folder, or with ``jdbc_url`` to a
    relational table.  With ``strict`` an unknown topic fails the job before
    anything is written.
    """
    return _append_lexicon(
        vectors(spark, data_dir), topic_words(spark, data_dir), n, grp_ts, lexicon_path, strict, jdbc_url, jdbc_table
    )


def saved_model_topic_lexicon(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    n: int = 200,
    grp_ts: int | None = None,
    lexicon_path: str | None = None,
) -> DataFrame:
    """The topic lexicon from a word-vector model that an earlier run saved; trains nothing."""
    return _append_lexicon(emb.stored_vectors(spark, model_path), topic_words(spark, data_dir), n, grp_ts, lexicon_path)


def _append_lexicon(
    v: DataFrame,
    tw: DataFrame,
    n: int,
    grp_ts: int | None,
    lexicon_path: str | None,
    strict: bool = False,
    jdbc_url: str | None = None,
    jdbc_table: str = "TOPIC_LEXICON",
) -> DataFrame:
    spark = v.sparkSession
    if strict:
        missing = tw.join(v.select(F.col("word").alias("topic")), "topic", "left_anti").limit(1).collect()
        if missing:
            raise ValueError(f"topic word not in the vocabulary: {missing[0]['topic']}")
    queries = sim.query_set(v, tw, "topic")
    stamp = grp_ts if grp_ts is not None else int(time.time() * 1000)
    lex = topics.topic_term_weights(sim.top_neighbours(sim.score_against_queries(v, queries), n), stamp)
    if jdbc_url:
        out = lex.select(
            F.col("base_term").alias("BASE_TERM"),
            F.col("comp_term").alias("COMP_TERM"),
            F.col("dist_val").alias("DIST_VAL"),
            F.col("grp_ts").alias("GRP_TS"),
        )
        jdbc_append(out, jdbc_url, jdbc_table)
        return lex
    path = lexicon_path or work_dir(spark, "topic_lexicon")
    # each run has a folder of its own, so a stamp that was used before is refused
    lex.drop("grp_ts").write.parquet(f"{path.rstrip('/')}/grp_ts={stamp}")
    # this run, read back from the one write rather than computed again
    return spark.read.schema(lex.schema).parquet(path).where(F.col("grp_ts") == stamp).select(*lex.columns)


def page_topic_scores(
    spark: SparkSession, data_dir: str, n_neighbours: int = 200, n: int = 3
) -> DataFrame:
    """Each page's n best topics by its nouns weighted with the topic lexicons."""
    from wordmill.operators.terms import term_frequency
    from wordmill.plans.common import page_noun_tokens

    v = vectors(spark, data_dir)
    queries = sim.query_set(v, topic_words(spark, data_dir), "topic")
    lex = topics.topic_term_weights(sim.top_neighbours(sim.score_against_queries(v, queries), n_neighbours), 0)
    toks = page_noun_tokens(spark, data_dir).select("crawl_no", F.col("morph").alias("term"))
    n_topics = queries.count()
    return topics.page_topic_scores(
        term_frequency(toks, "crawl_no", "term"), lex, "crawl_no", "term", n,
        lexicon_rows=n_topics * (n_neighbours + 1),
    )


def word_neighbour_weights(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Each topic's n nearest words, ranked and weighted with the population spread."""
    _, _, scored = _scored(spark, data_dir)
    return topics.neighbour_weights(sim.top_neighbours(scored, n))


def kmeans_assign_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word to its nearest topic-word centre (centres numbered by topic text)."""
    v = vectors(spark, data_dir)
    queries = sim.query_set(v, topic_words(spark, data_dir), "topic")
    return sim.nearest_centres(v, queries)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the topic-centre clustering."""
    v = vectors(spark, data_dir)
    assigned = kmeans_assign_centres(spark, data_dir).join(v, "word")
    return silhouette(assigned, "vector", "cluster")


# Expected results as DuckDB SQL (tables registered as views) for the default parameters;
# the tests compare the jobs with it.

_VECTORS = """
v AS (SELECT word, CAST(vector AS DOUBLE[]) AS v,
             sqrt(list_inner_product(CAST(vector AS DOUBLE[]), CAST(vector AS DOUBLE[]))) AS n
      FROM word_vectors),
q AS (SELECT v.word AS topic, v.v, v.n FROM (SELECT DISTINCT topic FROM topic_words) t
      JOIN v ON v.word = t.topic)"""


def neighbours_sql(n: int) -> str:
    return f"""
WITH {_VECTORS},
s AS (SELECT q.topic AS base_term, v.word, v.v AS wv, q.v AS qv,
             CASE WHEN q.n <> 0 AND v.n <> 0 THEN list_inner_product(q.v, v.v) / (q.n * v.n) END AS c
      FROM q CROSS JOIN v WHERE v.word <> q.topic),
r AS (SELECT *, row_number() OVER (PARTITION BY base_term ORDER BY c DESC, word ASC) AS rank
      FROM s WHERE c IS NOT NULL)
SELECT * FROM r WHERE rank <= {n}"""


WORD_VECTOR_NORMS_SQL = f"WITH {_VECTORS} SELECT word, n AS norm FROM v"

TOPIC_DOT_PRODUCTS_SQL = f"""
WITH {_VECTORS} SELECT q.topic, v.word, list_inner_product(q.v, v.v) AS dot FROM q CROSS JOIN v
"""

TOPIC_PAIR_COSINE_SQL = f"""
WITH {_VECTORS}
SELECT a.topic AS a, b.topic AS b,
       CASE WHEN a.n <> 0 AND b.n <> 0 THEN list_inner_product(a.v, b.v) / (a.n * b.n) END AS cosine
FROM q a JOIN q b ON a.topic < b.topic
"""

NEAREST_WORDS_SQL = f"""
SELECT base_term, CAST(rank AS INTEGER) AS rank, word, c AS similarity FROM ({neighbours_sql(10)})
"""

NEIGHBOUR_DISTANCE_STATS_SQL = f"""
SELECT base_term, count(*) AS cnt, avg(1 - c) AS avg_r, var_samp(1 - c) AS var_r, stddev_samp(1 - c) AS std_r
FROM ({neighbours_sql(200)}) GROUP BY base_term
"""

NEIGHBOUR_EUCLIDEAN_DISTANCES_SQL = f"""
SELECT base_term, word, sqrt(list_sum(list_transform(list_zip(qv, wv), lambda x: (x[1] - x[2]) * (x[1] - x[2]))))
       AS distance
FROM ({neighbours_sql(10)})
"""

WORD_NEIGHBOUR_WEIGHTS_SQL = f"""
SELECT base_term, CAST(rank AS INTEGER) AS rank, word, c AS similarity, 1 - c AS rvsim,
       CASE WHEN p <> 0 THEN exp(-((1 - c) * (1 - c)) / (10 * p)) END AS weight
FROM (SELECT *, stddev_pop(1 - c) OVER (PARTITION BY base_term) AS p FROM ({neighbours_sql(1000)}))
"""

KMEANS_ASSIGN_CENTRES_SQL = f"""
WITH {_VECTORS},
c AS (SELECT topic, v, CAST(row_number() OVER (ORDER BY topic) - 1 AS INTEGER) AS cluster FROM q),
d AS (SELECT v.word, c.cluster, c.topic,
             list_sum(list_transform(list_zip(c.v, v.v), lambda x: (x[1] - x[2]) * (x[1] - x[2]))) AS sqdist
      FROM v CROSS JOIN c)
SELECT word, cluster, topic AS centre_topic, sqdist FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY sqdist, cluster) AS k FROM d) WHERE k = 1
"""
