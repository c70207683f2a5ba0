"""Streaming jobs: running counts, hourly event-time windows, first arrivals, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sketchrank.functions.dates import event_time
from sketchrank.operators.cleaning import clean_records
from sketchrank.operators.drawings import filter_start_beyond, filter_word, outcome
from sketchrank.plans.batches import DrawingStore
from sketchrank.sources.tables import ARRIVAL
from sketchrank.streaming.sinks import KeyedUpsertSink


def recognition_counts_stream(records: DataFrame, word: str) -> DataFrame:
    """Running ``outcome, n`` over a stream of raw drawing records."""
    rows = filter_word(clean_records(records), word).withColumn("outcome", outcome())
    return rows.where(F.col("outcome").isNotNull()).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def country_counts_stream(records: DataFrame, word: str, distance: float) -> DataFrame:
    """Running ``countrycode, n`` of a word's drawings starting beyond ``distance``."""
    rows = filter_start_beyond(
        filter_word(records, word).where(F.col("countrycode").isNotNull()), distance
    )
    return rows.groupBy("countrycode").agg(F.count(F.lit(1)).alias("n"))


def hourly_counts(records: DataFrame, lateness: str = "4 days") -> DataFrame:
    """``window_start, drawings, recognized`` per UTC hour of event time.

    The watermark trails the newest event time by ``lateness``: hours older than that
    are closed and their state dropped; records that late would be ignored.
    """
    rows = records.select(
        event_time("timestamp").alias("event_time"),
        (F.lower(F.col("recognized")) == F.lit("true")).alias("is_true"),
    ).where(F.col("event_time").isNotNull())
    agg = rows.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("drawings"), F.count_if(F.col("is_true")).alias("recognized")
    )
    return agg.select(F.col("window.start").alias("window_start"), "drawings", "recognized")


def first_arrivals(records: DataFrame, key: str) -> DataFrame:
    """``arrival`` of each key's first record; the seen keys live in the query's state.

    The state holds no other columns: the records are looked up by their arrival afterwards.
    """
    return records.groupBy(key).agg(F.min(ARRIVAL).alias(ARRIVAL))


def start(stream: DataFrame, sink: KeyedUpsertSink, checkpoint: str, processing_time: str = "1 minute",
          output_mode: str = "update") -> StreamingQuery:
    """Run continuously, one micro-batch per ``processing_time``; returns the running query."""
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink.write)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=processing_time)
        .start()
    )


def run_available(stream: DataFrame, sink: KeyedUpsertSink, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop; state and progress stay in ``checkpoint``."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink.write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def upsert_lines(lines: DataFrame, store: DrawingStore, checkpoint: str, quarantine_path: str) -> None:
    """Apply a stream of raw NDJSON lines to ``store``, one batch per micro-batch.

    Each micro-batch is applied under its batch id, so a replay after a restart rewrites
    the same partitions and nothing is applied twice. Lines keep the order of their files'
    names, in whatever order the stream picks the files up.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id, F.col(ARRIVAL), quarantine_path, sequence=0)

    q = (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


__all__ = [
    "country_counts_stream", "first_arrivals", "hourly_counts",
    "recognition_counts_stream", "run_available", "start", "upsert_lines",
]
