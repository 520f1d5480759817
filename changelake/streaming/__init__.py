"""Structured Streaming jobs: continuous ingestion and continuously refreshed tables.

Every job reads a file source, processes each micro-batch in ``foreachBatch``
and writes idempotently (anti-join on event identity before appending), so a
batch replayed after a crash changes nothing.  Progress is checkpointed under
the shared work folder.  ``trigger="available_now"`` processes what is there
and stops, for tests and catch-up runs; the default is a micro-batch every
five minutes.
"""

from changelake.streaming.jobs import (
    event_counts_stream,
    ingest_stream,
    orders_by_status_stream,
    transition_alerts_stream,
    warehouse_refresh_stream,
)

__all__ = [
    "event_counts_stream",
    "ingest_stream",
    "orders_by_status_stream",
    "transition_alerts_stream",
    "warehouse_refresh_stream",
]
