"""Start streaming queries with a processing-time or available-now trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from listinglake.sources.storage import staging_scope

# How often the marketplace is scraped.
SCRAPE_INTERVAL = "15 minutes"


def start_stream(
    stream_df: DataFrame,
    location: str,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``handle_batch`` on each micro-batch, resuming from the checkpoint under ``location``.

    With an ``interval``, the query runs until stopped; otherwise it processes the available data
    and terminates. The last batch is replayed after a failure, so ``handle_batch`` must be
    idempotent. Any tables it stages are deleted when it returns.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        staging_scope()(handle_batch)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{location}/checkpoint")
        .trigger(**trigger)
        .start()
    )
