"""Incremental ingestion of a feed's successful pages into a landing table.

Unlike a poller that takes the newest 100 rows and jumps to the maximum key,
the stream reads every new row once; the checkpoint records what has been
read, so a restart neither re-reads nor skips pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordmill.operators.crawl import successful_since


def land_new_pages(
    pages: DataFrame,
    landing_path: str,
    checkpoint: str,
    seed_no: int = 9,
    after: int = 0,
    available_now: bool = True,
    interval: str = "5 seconds",
) -> StreamingQuery:
    """Append a feed's new successful pages (all columns) to ``landing_path``."""
    taken = successful_since(pages, seed_no, after)
    writer = (
        taken.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(landing_path)
