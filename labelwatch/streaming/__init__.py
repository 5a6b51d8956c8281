"""Structured Streaming jobs. Each runs ``foreachBatch`` with a checkpoint, writes its
results keyed by batch (so a replayed batch overwrites, never adds) and can run
continuously (processing-time trigger) or drain what is available and stop."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The service's micro-batch interval.
TRIGGER_INTERVAL = "15 seconds"


def run_query(writer: DataStreamWriter, drain: bool) -> StreamingQuery:
    """Start a query. With ``drain`` its micro-batches follow each other until the source has nothing new, and the query
    ends; a source with a limit per micro-batch would end after the first one with ``availableNow``."""
    if not drain:
        return writer.trigger(processingTime=TRIGGER_INTERVAL).start()
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query
