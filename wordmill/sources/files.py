"""File scans: ratings CSV, '::'-delimited ratings, LIBSVM and text lines.

Strict scans fail the whole job on the first malformed line: the check is
a ``raise_error`` inside the projection, so it runs on the executors as
the rows are read, without a separate validation pass.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import trim_space


def _fail_unless(ok: Column, message: Column) -> Column:
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))


def ratings_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """``user,item,rating`` lines as int, int and double.

    A missing, extra, empty or unparsable field fails the job, and so does a
    blank line.
    """
    p = spark.read.text(path).select("value", F.split("value", ",", -1).alias("p"))
    user, item = F.expr("try_cast(p[0] AS INT)"), F.expr("try_cast(p[1] AS INT)")
    rating = F.expr("try_cast(p[2] AS DOUBLE)")
    ok = (F.size("p") == 3) & user.isNotNull() & item.isNotNull() & rating.isNotNull()
    checked = _fail_unless(ok, F.concat(F.lit("malformed ratings line: "), F.col("value")))
    return p.where(checked).select(user.alias("user"), item.alias("item"), rating.alias("rating"))


def ratings_delimited_scan(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Lines of exactly four ``sep``-separated fields: user, movie, rating, time.

    Fields must parse as int, int, float and long; anything else fails the job.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), _regex_quote(sep), -1)
    p = lines.select(F.col("value"), parts.alias("p"))
    user = F.expr("try_cast(p[0] AS INT)")
    movie = F.expr("try_cast(p[1] AS INT)")
    rating = F.expr("try_cast(p[2] AS FLOAT)")
    rated = F.expr("try_cast(p[3] AS BIGINT)")
    ok = (
        (F.size("p") == 4)
        & user.isNotNull()
        & movie.isNotNull()
        & rating.isNotNull()
        & rated.isNotNull()
    )
    checked = _fail_unless(ok, F.concat(F.lit("malformed ratings line: "), F.col("value")))
    return p.where(checked).select(
        user.alias("user_id"), movie.alias("movie_id"), rating.alias("rating"), rated.alias("rated_at")
    )


def _regex_quote(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in s)


def libsvm_scan(
    spark: SparkSession, path: str, num_features: int | None = None, float_values: bool = False
) -> DataFrame:
    """``(label, features array<double>)`` from 1-based ``index:value`` lines.

    Without ``num_features`` the dimension is the largest index in the
    files.  ``float_values`` rounds values to single precision, for files
    written from float data.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    df = reader.load(path)
    feats = vector_to_array(F.col("features"))
    if float_values:
        feats = F.transform(feats, lambda x: x.cast("float").cast("double"))
    return df.select(F.col("label"), feats.alias("features"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(crawl_no, line_no, value)`` from ``crawl_no<TAB>line_no<TAB>text`` lines.

    Only ``\\n`` ends a line, so carriage returns stay inside the text.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    p = F.split(F.col("value"), "\t", 3)
    return lines.select(
        p[0].cast("bigint").alias("crawl_no"), p[1].cast("int").alias("line_no"), p[2].alias("value")
    )


def user_dictionary_scan(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A user dictionary of ``term<TAB>tag`` lines: its entries ``(term, pos)`` and the lines set aside (``line``).

    The tag follows a line's last tab; both parts are trimmed.  A line without
    a tab, or with an empty part, is no entry.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    cut = F.regexp_extract("line", r"(?s)^(.*)\t([^\t]*)$", 1), F.regexp_extract("line", r"(?s)^(.*)\t([^\t]*)$", 2)
    parts = lines.select("line", trim_space(cut[0]).alias("term"), trim_space(cut[1]).alias("pos"))
    entry = (F.col("term") != "") & (F.col("pos") != "")
    return parts.where(entry).select("term", "pos"), parts.where(~entry).select("line")
