"""Batch jobs over the drawing table and a new batch of raw NDJSON lines
(``drawing_lines``): ingestion with quarantine, upsert, incremental counts and a
date-partitioned copy of the clean records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.catalog.sql_rules import CLEAN, DRAWING_DATE, EVENT_TIME, RECOGNIZED
from sketchrank.config import scratch_path
from sketchrank.functions.dates import drawing_date, event_time
from sketchrank.functions.geometry import n_strokes
from sketchrank.functions.validation import is_clean, recognized_from_text
from sketchrank.operators.cleaning import clean_records
from sketchrank.plans.as_of import latest_as_of
from sketchrank.plans.batches import (
    DrawingStore,
    ingest_lines,
    write_partitioned_by_date,
)
from sketchrank.plans.history import DrawingHistory, load_report
from sketchrank.sources.drawings import RECORD_COLUMNS, parse_drawing_lines
from sketchrank.sources.tables import ARRIVAL, read_table

BATCH_ID = 1


def ingest_drawing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records with a clean flag from the raw lines; bad lines are quarantined.

    The quarantine (raw text of lines that are not JSON objects) and the typed rows are
    written under fresh folders in the checkpoint directory; the typed rows are returned.
    """
    lines = read_table(spark, tables_dir, "drawing_lines")
    records, bad = ingest_lines(lines)
    bad.write.parquet(scratch_path(spark, "quarantine"))
    path = scratch_path(spark, "ingested")
    records.select(*RECORD_COLUMNS, "clean").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _new_store(spark: SparkSession, tables_dir: str) -> DrawingStore:
    """A new drawing store whose base holds the clean records of the drawing table.

    The input folder is read-only, so each call stores its own base copy; a deployed
    store is created once and then only receives batches.
    """
    store = DrawingStore(spark, scratch_path(spark, "drawing-store"))
    store.create(read_table(spark, tables_dir, "drawings", arrival=True), F.col(ARRIVAL))
    return store


def merge_drawing_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drawing table after upserting the batch's clean records: one row per key.

    The batch is applied under its batch id unless that id is already committed, so a
    restarted job does not apply it twice.
    """
    store = _new_store(spark, tables_dir)
    lines = read_table(spark, tables_dir, "drawing_lines", arrival=True)
    if BATCH_ID not in store.applied_batches():
        store.apply(lines, BATCH_ID, F.col(ARRIVAL), quarantine_path=f"{store.path}/quarantine")
    return store.current()


def incremental_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country counts of current drawings, updated from the batch's changed keys only.

    Counts are stored before the batch and again with it, ready for the next one.
    """
    store = _new_store(spark, tables_dir)
    store.count_countries()
    store.apply(read_table(spark, tables_dir, "drawing_lines", arrival=True), BATCH_ID, F.col(ARRIVAL))
    return store.count_countries()


def drawings_by_date_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records written partitioned by drawing date, read back from the table."""
    clean = clean_records(read_table(spark, tables_dir, "drawings")).select(
        *RECORD_COLUMNS, drawing_date("timestamp").alias("drawing_date")
    )
    path = scratch_path(spark, "drawings-by-date")
    write_partitioned_by_date(clean, path)
    return spark.read.schema(clean.schema).parquet(path)


def drawing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each drawing, with the batches during which it was current."""
    history = DrawingHistory(spark, scratch_path(spark, "drawing-history"))
    history.apply(read_table(spark, tables_dir, "drawing_batches"))
    return history.read()


def drawings_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each row of the shape listing, the drawing as it stood on the day of the export.

    Versions are the clean records of the drawing table and of all batches that have an event
    time. At equal times batches win, then the later line or row.
    """
    def versions(records: DataFrame, recognized: F.Column, source: int, position: F.Column) -> DataFrame:
        time = event_time("timestamp")
        return records.where(time.isNotNull()).select(
            "key_id", drawing_date("timestamp").alias("day"), F.struct(time, F.lit(source), position).alias("age"),
            F.struct("word", "countrycode", recognized.alias("recognized"), time.alias("drawn_at"),
                     n_strokes("drawing").alias("strokes")).alias("version"))

    table = read_table(spark, tables_dir, "drawings", arrival=True).where(is_clean())
    lines = parse_drawing_lines(read_table(spark, tables_dir, "drawing_batches")).where("clean")
    line = F.struct(F.lit("").alias("file"), F.col("line_no").alias("row"))
    known = versions(table, recognized_from_text("recognized"), 0, F.col(ARRIVAL)).union(
        versions(lines, F.col("recognized"), 1, line))
    shapes = read_table(spark, tables_dir, "drawing_shapes").select("key_id", "collected_on")
    day = F.when(F.length("collected_on") == 10, drawing_date("collected_on")).alias("day")
    found = latest_as_of(shapes.select("*", day), known, "key_id", "age")
    return found.select("key_id", "collected_on", *(f"version.{c}" for c in ("word", "countrycode", "recognized", "drawn_at", "strokes")))


def batch_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of each batch: the lines it rejected and the drawings it added, changed or left alone."""
    return load_report(read_table(spark, tables_dir, "drawing_batches"))


# Equivalent DuckDB statements.
DRAWINGS_BY_DATE_PARTITION_SQL = f"""
SELECT key_id, word, countrycode, "timestamp", {RECOGNIZED} AS recognized, drawing, {DRAWING_DATE} AS drawing_date
FROM drawings WHERE {CLEAN}
"""

_FIELD_TEXT = "CASE WHEN json_type(line, '$.{f}') = 'VARCHAR' THEN line ->> '$.{f}' END"
_LINE_KEY = (
    "CASE WHEN json_type(line, '$.key_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN line ->> '$.key_id' END"
)
_LINE_FLAG = (
    "CASE json_type(line, '$.recognized') WHEN 'BOOLEAN' THEN CAST(line ->> '$.recognized' AS BOOLEAN) "
    "WHEN 'VARCHAR' THEN CASE lower(line ->> '$.recognized') WHEN 'true' THEN true WHEN 'false' THEN false END END"
)

_PARSED_LINES = f"""
  SELECT {_LINE_KEY} AS key_id, {_FIELD_TEXT.format(f="word")} AS word,
         {_FIELD_TEXT.format(f="countrycode")} AS countrycode, {_FIELD_TEXT.format(f="timestamp")} AS "timestamp",
         {_LINE_FLAG} AS recognized, TRY_CAST(line -> '$.drawing' AS INTEGER[][][]) AS drawing"""
_IS_OBJECT = "NOT regexp_full_match(line, '\\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'"
_PARSED_CLEAN = """coalesce(regexp_full_match(word, '[ A-Za-z]+'), false)
          AND coalesce(regexp_full_match(countrycode, '[A-Z]{2}'), false)
          AND coalesce(regexp_full_match(key_id, '[0-9]{16}'), false)
          AND recognized IS NOT NULL"""

INGEST_DRAWING_LINES_SQL = f"""
WITH p AS ({_PARSED_LINES} FROM drawing_lines WHERE {_IS_OBJECT})
SELECT *, {_PARSED_CLEAN} AS clean FROM p
"""

# The last clean line of each key and batch, and what the key held before.
_BATCH_RECORDS = f"""
WITH p AS ({_PARSED_LINES}, batch, line_no, line FROM drawing_batches WHERE {_IS_OBJECT}),
r AS (SELECT key_id, batch, {{'w': word, 'c': countrycode, 't': "timestamp", 'r': recognized, 'd': drawing}} AS v
      FROM p WHERE {_PARSED_CLEAN}
      QUALIFY row_number() OVER (PARTITION BY key_id, batch ORDER BY line_no DESC, line DESC) = 1),
b AS (SELECT *, lag(v) OVER k AS before, row_number() OVER k = 1 AS added FROM r WINDOW k AS (PARTITION BY key_id ORDER BY batch))
"""

DRAWING_HISTORY_SQL = f"""{_BATCH_RECORDS}
SELECT key_id, batch AS valid_from, lead(batch) OVER (PARTITION BY key_id ORDER BY batch) AS valid_to,
       v.w AS word, v.c AS countrycode, v.t AS "timestamp", v.r AS recognized, v.d AS drawing
FROM b WHERE added OR v IS DISTINCT FROM before
"""

BATCH_LOAD_REPORT_SQL = f"""{_BATCH_RECORDS},
k AS (SELECT batch, count_if(added) AS inserted, count_if(NOT added AND v IS DISTINCT FROM before) AS updated,
             count_if(NOT added AND v IS NOT DISTINCT FROM before) AS unchanged FROM b GROUP BY batch),
c AS (SELECT batch, count(*) AS objects, count_if({_PARSED_CLEAN}) AS clean FROM p GROUP BY batch),
l AS (SELECT batch, count(*) AS lines, count_if(regexp_full_match(line, '\\s*')) AS blank FROM drawing_batches GROUP BY batch)
SELECT batch, lines, blank, lines - blank - coalesce(objects, 0) AS quarantined,
       coalesce(objects, 0) - coalesce(clean, 0) AS unclean, coalesce(clean, 0) AS clean, coalesce(inserted, 0) AS inserted,
       coalesce(updated, 0) AS updated, coalesce(unchanged, 0) AS unchanged,
       coalesce(sum(inserted) OVER (ORDER BY batch), 0) AS current_keys
FROM l LEFT JOIN c USING (batch) LEFT JOIN k USING (batch)
"""

DRAWINGS_AS_OF_SQL = f"""
WITH p AS ({_PARSED_LINES}, line_no FROM drawing_batches WHERE {_IS_OBJECT}),
v AS (SELECT key_id, {EVENT_TIME} AS drawn_at, 1 AS source, line_no AS pos, word, countrycode, recognized, drawing FROM p WHERE {_PARSED_CLEAN}
      UNION ALL SELECT key_id, {EVENT_TIME}, 0, pos, word, countrycode, {RECOGNIZED}, drawing
      FROM (SELECT *, row_number() OVER () AS pos FROM drawings) WHERE {CLEAN}),
s AS (SELECT *, row_number() OVER () AS id, CASE WHEN regexp_full_match(collected_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN try_strptime(collected_on, '%Y-%m-%d') END AS day FROM drawing_shapes)
SELECT s.key_id, collected_on, v.word, v.countrycode, v.recognized, v.drawn_at, CAST(len(v.drawing) AS INTEGER) AS strokes
FROM s LEFT JOIN v ON v.key_id = s.key_id AND v.drawn_at < s.day + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY id ORDER BY v.drawn_at DESC NULLS LAST, v.source DESC, v.pos DESC) = 1
"""
