import math

from pyspark.sql import functions as F
from wordmill.plans import model_jobs


def test_lda_mixtures_sum_to_one(spark, sf01):
    mix = model_jobs.lda_page_topics(spark, sf01, k=4, max_iter=3)
    sums = mix.groupBy("crawl_no").agg(F.sum("weight").alias("s"), F.count(F.lit(1)).alias("k"))
    assert sums.where((F.abs(F.col("s") - 1.0) > 1e-6) | (F.col("k") != 4)).count() == 0
    terms = model_jobs.lda_topic_terms(spark, sf01, k=4, max_iter=3)
    assert terms.groupBy("topic").count().where("count != 3").count() == 0


def test_cluster_reports(spark, sf01):
    rep = model_jobs.kmeans_word_centres(spark, sf01).collect()
    assert sorted(r.cluster for r in rep) == [0, 1]
    assert sum(r.size for r in rep) == spark.read.parquet(f"{sf01}/word_vectors.parquet").count()
    assert len({r.silhouette for r in rep}) == 1 and -1 <= rep[0].silhouette <= 1
    pages = model_jobs.page_vector_centres(spark, sf01).collect()
    assert sum(r.size for r in pages) == spark.read.parquet(f"{sf01}/crawl_pages.parquet").count()
