"""Helper for starting streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``, a folder on shared storage.

    With a trigger ``interval`` such as ``"10 minutes"``, the query runs until stopped. Without one, it processes
    all available data and stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
