"""Streaming queries over the drawing tables, each run until the input is consumed.

Every call starts a fresh query with its checkpoint and sink under new folders in the
checkpoint directory, processes all available input, and returns the sink's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.catalog import drawing_counts
from sketchrank.config import scratch_path
from sketchrank.plans.batches import DrawingStore
from sketchrank.sources.drawings import RECORD_COLUMNS
from sketchrank.sources.tables import ARRIVAL, read_table, table_path
from sketchrank.streaming import jobs
from sketchrank.streaming.sinks import KeyedUpsertSink
from sketchrank.streaming.sources import read_stream


def _drawing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, "drawings"))


def _run(spark: SparkSession, stream: DataFrame, keys: list[str], schema, name: str) -> DataFrame:
    sink = KeyedUpsertSink(spark, scratch_path(spark, f"{name}-sink"), keys)
    jobs.run_available(stream, sink, scratch_path(spark, f"{name}-checkpoint"))
    return sink.read(schema)


def streaming_recognition_counts(spark: SparkSession, tables_dir: str, word: str = "kite") -> DataFrame:
    """Recognition counts of a word kept up to date as drawing records arrive."""
    s = jobs.recognition_counts_stream(_drawing_stream(spark, tables_dir), word)
    return _run(spark, s, ["outcome"], "outcome string, n bigint", "recognition-counts")


def streaming_country_counts_by_distance(spark: SparkSession, tables_dir: str, word: str = "kite", distance: float = 100) -> DataFrame:
    """Per-country counts of a word's drawings starting beyond a distance, as records arrive."""
    s = jobs.country_counts_stream(_drawing_stream(spark, tables_dir), word, distance)
    return _run(spark, s, ["countrycode"], "countrycode string, n bigint", "country-counts")


def streaming_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawings per UTC hour of event time, tolerating records up to four days late."""
    s = jobs.hourly_counts(_drawing_stream(spark, tables_dir), "4 days")
    return _run(
        spark, s, ["window_start"], "window_start timestamp, drawings bigint, recognized bigint", "hourly-counts"
    )


def streaming_dedup_drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival of every drawing key, re-sent records dropped."""
    s = jobs.first_arrivals(_drawing_stream(spark, tables_dir), "key_id")
    firsts = _run(spark, s, ["key_id"], f"key_id string, {ARRIVAL} struct<file: string, row: bigint>", "first-arrivals")
    drawings = read_table(spark, tables_dir, "drawings", arrival=True)
    # An arrival is one record's only. The arrivals are hashed, so the records with their drawings are never sorted.
    return drawings.join(firsts.select(ARRIVAL).hint("shuffle_hash"), ARRIVAL, "left_semi").select(*RECORD_COLUMNS)


def streaming_drawing_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean drawing table after applying the stream of raw lines as upserts by key."""
    store = DrawingStore(spark, scratch_path(spark, "drawing-store"))
    store.create(read_table(spark, tables_dir, "drawings", arrival=True), F.col(ARRIVAL))
    lines = read_stream(spark, table_path(tables_dir, "drawing_lines"))
    jobs.upsert_lines(lines, store, scratch_path(spark, "upsert-checkpoint"), f"{store.path}/quarantine")
    return store.current()


# Equivalent DuckDB statements: the streams' final results equal these batch queries.
STREAMING_RECOGNITION_COUNTS_SQL = drawing_counts.RECOGNITION_COUNTS_SQL

STREAMING_COUNTRY_COUNTS_BY_DISTANCE_SQL = drawing_counts.COUNTRY_COUNTS_BY_DISTANCE_SQL

STREAMING_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', t) AS window_start, count(*) AS drawings,
       CAST(count_if(coalesce(lower(recognized) = 'true', false)) AS BIGINT) AS recognized
FROM (SELECT recognized,
             CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})? UTC')
                  THEN try_strptime(substr("timestamp", 1, 19), '%Y-%m-%d %H:%M:%S') END AS t
      FROM drawings)
WHERE t IS NOT NULL GROUP BY 1
"""
