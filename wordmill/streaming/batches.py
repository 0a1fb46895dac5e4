"""Partial results of a stream, kept per micro-batch.

Each batch writes its own ``batch_id`` partition, and readers add up the rows
of all batches.  A batch that runs again after a stop replaces its earlier
output, so nothing is lost or counted twice, and no result has to be held in
the stream's state or written anew by every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.session import path_exists


def run_in_batches(
    rows: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch of ``rows`` below ``path``.

    Batch numbers belong to one checkpoint, so a folder that exists is refused
    unless the checkpoint does too.
    """
    if path_exists(rows.sparkSession, path) and not path_exists(rows.sparkSession, checkpoint):
        raise FileExistsError(f"{path} exists and was not written by this query")

    def write(batch: DataFrame, batch_id: int) -> None:
        out = partial(batch).withColumn("batch_id", F.lit(batch_id))
        if partition_by:
            # one file per partition, more only for a large one
            out = out.hint("rebalance", *partition_by)
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partition_by).parquet(path)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
