"""Structured Streaming versions of the drawing jobs.

Streams read table files (Parquet) as they appear, keep their running state in the
query's checkpoint, and write every micro-batch idempotently: a sink partition is keyed
by the batch id and overwritten when a batch is replayed after a restart, so results are
neither lost nor counted twice.
"""

from sketchrank.streaming.sinks import KeyedUpsertSink
from sketchrank.streaming.sources import read_stream
from sketchrank.streaming.jobs import (
    first_arrivals,
    hourly_counts,
    recognition_counts_stream,
    country_counts_stream,
    run_available,
    start,
    upsert_lines,
)

__all__ = [
    "KeyedUpsertSink", "read_stream", "first_arrivals", "hourly_counts",
    "recognition_counts_stream", "country_counts_stream", "run_available", "start", "upsert_lines",
]
