"""Streaming jobs equal their batch forms, survive restarts, and keep first arrivals."""

import datetime as dt
import json
import os
import re
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sketchrank.catalog import batches, drawing_counts, streams
from sketchrank.plans.batches import DrawingStore
from sketchrank.sources.tables import ARRIVAL, read_table, with_arrival
from sketchrank.streaming import KeyedUpsertSink, jobs, read_stream
from tests.conftest import tables

SCALE = "sf0.01"


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def split_table(src, folder, parts):
    """Write the table's rows, in order, as ``parts`` files part-0 ... part-<n-1>."""
    t = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_recognition_and_country_streams_equal_batch(spark):
    folder = tables(SCALE)
    assert as_set(streams.streaming_recognition_counts(spark, folder)) == as_set(drawing_counts.recognition_counts(spark, folder))
    assert as_set(streams.streaming_country_counts_by_distance(spark, folder)) == as_set(
        drawing_counts.country_counts_by_distance(spark, folder))


def test_restart_neither_loses_nor_double_counts(spark, workdir):
    staging = os.path.join(workdir, "staging")
    paths = split_table(f"{tables(SCALE)}/drawings.parquet", staging, 4)
    live = os.path.join(workdir, "live")
    os.makedirs(live)
    sink = KeyedUpsertSink(spark, os.path.join(workdir, "sink"), ["outcome"])
    ckpt = os.path.join(workdir, "ckpt")
    for batch in (paths[:2], paths[2:], []):
        for p in batch:
            os.rename(p, os.path.join(live, os.path.basename(p)))
        stream = jobs.recognition_counts_stream(read_stream(spark, live), "kite")
        jobs.run_available(stream, sink, ckpt)
    assert as_set(sink.read()) == as_set(drawing_counts.recognition_counts(spark, tables(SCALE)))


def test_dedup_stream_keeps_first_arrival_across_batches(spark, workdir):
    live = os.path.join(workdir, "live")
    split_table(f"{tables(SCALE)}/drawings.parquet", live, 5)
    first = {}
    for r in pq.read_table(f"{tables(SCALE)}/drawings.parquet").to_pylist():
        first.setdefault(r["key_id"], (r["word"], r["countrycode"], r["timestamp"], r["recognized"]))
    stream = jobs.first_arrivals(read_stream(spark, live, max_files_per_trigger=1), "key_id")
    sink = KeyedUpsertSink(spark, os.path.join(workdir, "sink"), ["key_id"])
    jobs.run_available(stream, sink, os.path.join(workdir, "ckpt"))
    rows = with_arrival(spark.read.parquet(live)).join(sink.read(), ["key_id", ARRIVAL])
    got = {r.key_id: (r.word, r.countrycode, r.timestamp, r.recognized) for r in rows.collect()}
    assert got == first
    whole = {r.key_id: (r.word, r.countrycode, r.timestamp, r.recognized)
             for r in streams.streaming_dedup_drawings(spark, tables(SCALE)).collect()}
    assert whole == first


def test_hourly_counts_match_model(spark):
    want = Counter()
    rec = Counter()
    for r in pq.read_table(f"{tables(SCALE)}/drawings.parquet").to_pylist():
        ts = r["timestamp"]
        if ts is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC", ts):
            continue
        try:
            hour = dt.datetime.strptime(ts[:13], "%Y-%m-%d %H")
            dt.datetime.strptime(ts[:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        want[hour] += 1
        rec[hour] += int((r["recognized"] or "").lower() == "true")
    got = {r.window_start.replace(tzinfo=None): (r.drawings, r.recognized)
           for r in streams.streaming_hourly_counts(spark, tables(SCALE)).collect()}
    assert got == {h: (n, rec[h]) for h, n in want.items()}


def test_upsert_stream_equals_batch_merge(spark):
    folder = tables(SCALE)
    assert as_set(streams.streaming_drawing_upsert(spark, folder)) == as_set(batches.merge_drawing_batch(spark, folder))


def test_upsert_stream_orders_lines_by_file_name_not_by_age(spark, workdir):
    # Made-up lines for one key; the file with the later name is the older one.
    os.makedirs(os.path.join(workdir, "lines"))
    for age, name, country in ((10, "a", "AA"), (5000, "b", "BB")):
        path = os.path.join(workdir, "lines", f"{name}.parquet")
        line = json.dumps({"word": "kite", "countrycode": country, "key_id": "1" * 16, "recognized": True, "drawing": [[[1], [2]]]})
        pq.write_table(pa.table({"line": [line]}), path)
        os.utime(path, (time.time() - age,) * 2)
    store = DrawingStore(spark, os.path.join(workdir, "store"))
    store.create(read_table(spark, tables(SCALE), "drawings", arrival=True).limit(0), F.col(ARRIVAL))
    lines = read_stream(spark, os.path.join(workdir, "lines"), max_files_per_trigger=1)
    jobs.upsert_lines(lines, store, os.path.join(workdir, "ckpt"), os.path.join(workdir, "quarantine"))
    assert store.applied_batches() == {0, 1}
    assert [(r.countrycode, r.drawing) for r in store.current().collect()] == [("BB", [[[1], [2]]])]


def test_empty_sink_reads_as_empty_table(spark, workdir):
    sink = KeyedUpsertSink(spark, os.path.join(workdir, "never-written"), ["outcome"])
    assert sink.read("outcome string, n bigint").count() == 0


def test_continuous_run_reaches_the_batch_result(spark, workdir):
    sink = KeyedUpsertSink(spark, os.path.join(workdir, "sink"), ["countrycode"])
    stream = jobs.country_counts_stream(read_stream(spark, f"{tables(SCALE)}/drawings.parquet"), "kite", 100)
    q = jobs.start(stream, sink, os.path.join(workdir, "ckpt"), processing_time="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert as_set(sink.read()) == as_set(drawing_counts.country_counts_by_distance(spark, tables(SCALE)))


def test_first_arrivals_are_looked_up_without_sorting_the_records(spark, capsys):
    streams.streaming_dedup_drawings(spark, tables("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
