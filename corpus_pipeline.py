"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, data_dir), works on all that the stage before
it kept, and returns a table with the columns of ``documents``; the last adds
what the mix needs.  ``run`` writes every stage as Parquet in the session's
shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.llm import decontamination, mixing, quality_classifier, secrets, simhash
from wordmill.llm.common import documents
from wordmill.session import work_dir
from wordmill.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects; it is trained on the stage's own documents."""
    model = quality_classifier.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets within the texts."""
    return secrets.redact_secrets(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training stream: documents in mixed order, once per turn, with the words to take from each."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_by_weight),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    docs, folder = documents(spark, data_dir), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
