"""Streaming reads of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wordmill.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of ``<data_dir>/<name>.parquet`` with a declared schema.

    A folder table streams its part files as they arrive; a single-file
    table is picked out of its folder with a glob filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def line_stream(spark: SparkSession, fmt: str = "socket", schema: str | None = None, **options) -> DataFrame:
    """A stream of text lines (``value``) from any line source, such as a socket
    (``host``, ``port``) or a folder of text files (``path``).  With folders
    named ``<column>=<value>`` in between, ``schema`` declares their columns too."""
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    path = options.pop("path", None)
    reader = reader.options(**options)
    return reader.load(path) if path is not None else reader.load()
