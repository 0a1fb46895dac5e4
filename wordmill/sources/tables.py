"""Parquet table scans with declared schemas.

A table named ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a
folder of parts).  Declaring the schema avoids inference and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; known tables get their declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")
