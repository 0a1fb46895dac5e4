"""Task-level parallelism for CPU-heavy steps on small inputs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when the input has fewer partitions.

    Used before CPU-bound per-row work (Python word finding, array
    arithmetic against a query set): a small table stored in one or two row
    groups would otherwise run on one or two cores.  Inputs that already have
    at least as many splits as slots are returned unchanged, without a shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


# Rows a broadcast side may have; a dictionary of this many short terms is
# tens of megabytes, well within executor memory.
BROADCAST_ROW_LIMIT = 1 << 20


def bounded_broadcast(df: DataFrame, max_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when ``max_rows`` is within ``limit``.

    ``max_rows`` is an upper bound on the rows of ``df`` that follows from how
    it was built (a vocabulary size limit, topics times neighbours), so the
    decision needs no extra pass over the data.  Beyond the limit the side is
    left unmarked: the planner shuffles it, or broadcasts it anyway when its
    measured size at run time allows.
    """
    return F.broadcast(df) if max_rows <= limit else df


# Bytes a side may measure to be sent to every executor.
BROADCAST_BYTE_LIMIT = 64 << 20


def broadcast_within(df: DataFrame, row_bytes: Column, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its rows, ``row_bytes`` each, sum to at most ``limit``.

    The sum reads ``df`` once, so pass a checkpointed or stored table.
    """
    size = df.agg(F.sum(row_bytes).alias("bytes")).first()["bytes"] or 0
    return F.broadcast(df) if size <= limit else df


def splittable(df: DataFrame) -> DataFrame:
    """Let adaptive execution split the hot keys of what ``df`` is joined to.

    Spark splits a hot key only where both sides of a join come straight from
    a shuffle.  A table just aggregated by the join key does not, so it is
    dealt out once more; it has one row per key, few beside the other side.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def shuffled_side(df: DataFrame) -> DataFrame:
    """Have ``df`` joined by shuffle, so that neither side passes through the Spark driver.

    Spark guesses the size of a table of words from the compressed file of texts
    they were cut from, up to a hundred times too small, and then broadcasts
    tables of any real size.
    """
    return df.hint("merge")


# Rows that one task groups at a time: some hundred megabytes of short keys.
GROUPED_ROW_LIMIT = 1 << 21


def dealt_for_grouping(df: DataFrame, keys: list[str], rows: int, limit: int = GROUPED_ROW_LIMIT) -> DataFrame:
    """Deal the ``rows`` rows of ``df`` out by ``keys`` when they are more than ``limit`` for each task slot.

    Grouping by the same keys then takes no other shuffle, and a task's memory
    does not grow with the table.  Smaller tables are returned unchanged, so
    that rows are combined before they are shuffled.
    """
    if rows <= limit * df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(math.ceil(rows / limit), *keys)
