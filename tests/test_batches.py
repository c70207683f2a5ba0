"""Ingestion with quarantine, upserts into the drawing store, incremental counts and the
date-partitioned table, checked against a plain-Python model of the batch."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sketchrank.catalog import batches
from sketchrank.functions.dates import drawing_date
from sketchrank.operators.cleaning import clean_records
from sketchrank.plans.batches import DrawingStore, country_counts, current_records, write_partitioned_by_date
from sketchrank.plans.history import DrawingHistory
from sketchrank.sources.drawings import parse_drawing_lines, quarantined_lines
from sketchrank.sources.tables import ARRIVAL, read_table
from tests.conftest import tables

SCALE = "sf0.01"


def full(v, p):
    return isinstance(v, str) and re.fullmatch(p, v, flags=re.ASCII) is not None


def is_clean(word, country, key, recognized):
    return full(word, r"[ A-Za-z]+") and full(country, r"[A-Z]{2}") and full(key, r"[0-9]{16}") and recognized is not None


def text_flag(v):
    return {"true": True, "false": False}.get(v.lower()) if isinstance(v, str) else None


def parse_line(line):
    """Plain-Python reading of one raw line; None when it is not a JSON object."""
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    key = obj.get("key_id")
    key = str(key) if isinstance(key, int) and not isinstance(key, bool) else key if isinstance(key, str) else None
    rec = obj.get("recognized")
    rec = rec if isinstance(rec, bool) else text_flag(rec)
    return {"key_id": key, "word": obj.get("word"), "countrycode": obj.get("countrycode"),
            "timestamp": obj.get("timestamp"), "recognized": rec, "drawing": strokes(obj.get("drawing"))}


def strokes(v, depth=3):
    """``v`` as nested tuples if it is an array of arrays of integer arrays, else None."""
    if depth == 0:
        return v if isinstance(v, int) and not isinstance(v, bool) else "bad"
    inner = [strokes(x, depth - 1) for x in v] if isinstance(v, list) else ["bad"]
    return (None if depth == 3 else "bad") if "bad" in inner else tuple(inner)


def expected_merge(scale=SCALE):
    current = {}
    for r in pq.read_table(f"{tables(scale)}/drawings.parquet").to_pylist():
        rec = text_flag(r["recognized"])
        if is_clean(r["word"], r["countrycode"], r["key_id"], rec):
            current[r["key_id"]] = (r["word"], r["countrycode"], r["timestamp"], rec, strokes(r["drawing"]), False)
    for r in pq.read_table(f"{tables(scale)}/drawing_lines.parquet").to_pylist():
        p = parse_line(r["line"]) if r["line"].strip() else None
        if p and is_clean(p["word"], p["countrycode"], p["key_id"], p["recognized"]):
            current[p["key_id"]] = (p["word"], p["countrycode"], p["timestamp"], p["recognized"], p["drawing"], True)
    return current


def merged_dict(df):
    return {r.key_id: (r.word, r.countrycode, r.timestamp, r.recognized, strokes(r.drawing), r.from_batch) for r in df.collect()}


def test_parse_lines_and_quarantine(spark):
    # Raw lines made up for the test: valid, integer key, junk, array, blank, unknown field.
    lines = spark.createDataFrame([(l,) for l in [
        '{"word":"kite","countrycode":"US","timestamp":"t","recognized":"TRUE","key_id":"0000000000000001","drawing":[[[1],[2]]]}',
        '{"word":"kite","countrycode":"US","recognized":false,"key_id":1234567890123456,"keyid":"x"}',
        '{not json', '[1, 2]', '   ', '', '{"word":"k\\u00e0te","recognized":"yes","drawing":"oops"}',
    ]], "line string")
    parsed = parse_drawing_lines(lines).collect()
    assert [(r.key_id, r.recognized, r.clean) for r in parsed] == [
        ("0000000000000001", True, True), ("1234567890123456", False, True), (None, None, False)]
    assert parsed[2].word == "kàte" and parsed[2].drawing is None
    assert sorted(r.line for r in quarantined_lines(lines).collect()) == ["[1, 2]", "{not json"]


STRICT_LINES = {
    # Lines made up for the test, each with the record it holds (None: no JSON object).
    '{"key_id":"1234567890123456","word":"kite","countrycode":"US","recognized":true,"x":1,"x":2}': ("1234567890123456", "kite", True),
    '{"key_id":12345678901234567890,"word":"kite","recognized":"False"}': ("12345678901234567890", "kite", False),
    '{"key_id":123456789012345678901234567890123456789012,"drawing":[[[1],[2]]]}': ("123456789012345678901234567890123456789012", None, None),
    '{"key_id":1.0,"word":"kite","drawing":"oops","recognized":1}': (None, "kite", None),
    '{"key_id":{"a":1},"word":["kite"],"recognized":null}': (None, None, None),
    "{'key_id':'1234567890123456','word':'kite'}": None,
    '{"word":"ki\tte"}': None,
    '{"word":"kite"} tail': None,
    '{"word":"kite"}{"word":"kite"}': None,
    '{"x":NaN}': None,
}


def test_lines_are_read_strictly_everywhere(spark, workdir):
    lines = spark.createDataFrame([(l, 1, i) for i, l in enumerate(STRICT_LINES)], "line string, batch int, line_no bigint")
    expected = sorted([r for r in STRICT_LINES.values() if r], key=repr)
    record = lambda r: (r.key_id, r.word, r.recognized)
    assert sorted(map(record, parse_drawing_lines(lines).collect()), key=repr) == expected
    bad = [l for l, r in STRICT_LINES.items() if r is None]
    assert sorted(r.line for r in quarantined_lines(lines).collect()) == sorted(bad)
    store = DrawingStore(spark, os.path.join(workdir, "store"))
    store.create(read_table(spark, tables(SCALE), "drawings", arrival=True).limit(0), F.col(ARRIVAL))
    store.apply(lines, 1, F.struct(F.lit("").alias("file"), F.col("line_no").alias("row")), os.path.join(workdir, "q"))
    assert [record(r) for r in store.current().collect()] == [("1234567890123456", "kite", True)]
    history = DrawingHistory(spark, os.path.join(workdir, "history"))
    history.apply(lines)
    assert [(r.key_id, r.word, r.recognized) for r in history.read().collect()] == [("1234567890123456", "kite", True)]


def test_ingest_counts_every_object_line(spark):
    got = batches.ingest_drawing_lines(spark, tables(SCALE))
    lines = [r["line"] for r in pq.read_table(f"{tables(SCALE)}/drawing_lines.parquet").to_pylist()]
    objects = [p for p in (parse_line(l) for l in lines if l.strip()) if p is not None]
    assert got.count() == len(objects)
    assert got.where("clean").count() == sum(
        is_clean(p["word"], p["countrycode"], p["key_id"], p["recognized"]) for p in objects)


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_merge_matches_model(spark, scale):
    assert merged_dict(batches.merge_drawing_batch(spark, tables(scale))) == expected_merge(scale)


def test_reapplying_a_batch_changes_nothing(spark, workdir):
    store = DrawingStore(spark, os.path.join(workdir, "store"))
    store.create(read_table(spark, tables(SCALE), "drawings", arrival=True), F.col(ARRIVAL))
    lines = read_table(spark, tables(SCALE), "drawing_lines", arrival=True)
    store.apply(lines, 1, F.col(ARRIVAL), os.path.join(workdir, "q"))
    first = merged_dict(store.current())
    store.apply(lines, 1, F.col(ARRIVAL), os.path.join(workdir, "q"))
    assert merged_dict(store.current()) == first == expected_merge()
    assert store.applied_batches() == {1}
    q = spark.read.parquet(os.path.join(workdir, "q"))
    assert q.where("reason = 'unparseable'").count() > 0 and q.where("reason = 'unclean'").count() > 0


def test_incremental_counts_equal_counts_from_scratch(spark):
    got = {r.countrycode: (r.drawings, r.recognized) for r in batches.incremental_country_counts(spark, tables(SCALE)).collect()}
    want = {}
    for word, country, ts, rec, *_ in expected_merge().values():
        d, r = want.get(country, (0, 0))
        want[country] = (d + 1, r + int(rec))
    assert got == want


def test_stored_counts_follow_every_batch(spark, workdir):
    store = DrawingStore(spark, os.path.join(workdir, "store"))
    store.create(read_table(spark, tables(SCALE), "drawings", arrival=True), F.col(ARRIVAL))
    store.count_countries()
    lines = read_table(spark, tables(SCALE), "drawing_lines", arrival=True)
    store.apply(lines, 1, F.col(ARRIVAL))
    store.count_countries()
    moved = lines.withColumn("line", F.regexp_replace("line", '"countrycode": ?"[A-Z]{2}"', '"countrycode": "ZZ"'))
    store.apply(moved, 2, F.col(ARRIVAL))
    reopened = DrawingStore(spark, store.path)
    counts = sorted(map(tuple, reopened.count_countries().collect()))
    assert counts == sorted(map(tuple, country_counts(reopened.current()).collect()))
    assert max(counts)[0] == "ZZ"
    assert sorted(map(tuple, reopened.count_countries().collect())) == counts


def test_partitioned_table_round_trip_and_rerun(spark, workdir):
    got = batches.drawings_by_date_partition(spark, tables(SCALE))
    clean = clean_records(read_table(spark, tables(SCALE), "drawings"))
    assert got.count() == clean.count()
    assert got.where("drawing_date IS NULL").count() == clean.where(drawing_date("timestamp").isNull()).count()
    assert len(got.inputFiles()) == got.select("drawing_date").distinct().count()
    path = os.path.join(workdir, "by-date")
    rows = clean.withColumn("drawing_date", drawing_date("timestamp"))
    write_partitioned_by_date(rows, path)
    one_day = rows.where("drawing_date = DATE'2026-03-02'")
    write_partitioned_by_date(one_day, path)
    again = spark.read.schema(rows.schema).parquet(path)
    assert again.count() == rows.count()
    pruned = again.where("drawing_date = DATE'2026-03-02'")
    assert "PartitionFilters: [isnotnull(drawing_date" in pruned._jdf.queryExecution().executedPlan().toString()


def test_compaction_keeps_the_current_table(spark, workdir):
    store = DrawingStore(spark, os.path.join(workdir, "store"))
    store.create(read_table(spark, tables(SCALE), "drawings", arrival=True), F.col(ARRIVAL))
    assert store.compact() is None
    lines = read_table(spark, tables(SCALE), "drawing_lines", arrival=True)
    store.apply(lines, 1, F.col(ARRIVAL))
    assert store.compact() == 1 and store.compactions() == [1]
    assert merged_dict(store.current()) == expected_merge()
    # A later batch (the same lines again, as a newer batch) lands on top of the compaction.
    store.apply(lines, 2, F.col(ARRIVAL))
    assert merged_dict(store.current()) == expected_merge()
    assert store.records().count() < store.spark.read.parquet(store.base_path).count() + 2 * lines.count()
    assert store.compact() == 2 and merged_dict(store.current()) == expected_merge()


def buckets_read(df):
    """The bucket folders whose files ``df`` reads; all others are left out when the scan is planned."""
    scans = re.findall(r"PartitionFilters: \[(.*?)\]", df._jdf.queryExecution().executedPlan().toString())
    assert any("bucket" in filters for filters in scans)
    files = df.select(F.input_file_name().alias("f")).distinct().collect()
    return {int(b) for r in files for b in re.findall(r"bucket=(\d+)", r.f)}


def test_batches_read_and_rewrite_only_their_buckets(spark, workdir):
    store = DrawingStore(spark, os.path.join(workdir, "store"))
    store.create(read_table(spark, tables(SCALE), "drawings", arrival=True), F.col(ARRIVAL), buckets=16)
    store.count_countries()
    lines = read_table(spark, tables(SCALE), "drawing_lines", arrival=True)
    few = lines.where(F.col("line").rlike('"key_id": ?"[0-9]{14}(00|37)"'))
    store.apply(few, 1, F.col(ARRIVAL))
    touched = {r.bucket for r in store.batch(1).select("bucket").distinct().collect()}
    assert 0 < len(touched) < 16
    assert buckets_read(store.records(buckets=touched)) == touched
    assert sorted(map(tuple, store.count_countries().collect())) == sorted(map(tuple, country_counts(store.current()).collect()))

    before = merged_dict(store.current())
    assert store.compact(least_share=0.9) is None and store.compact() == 1
    rewritten = {int(d.split("=")[1]) for d in os.listdir(f"{store.path}/compacted/upto=1") if d.startswith("bucket=")}
    assert rewritten == touched and merged_dict(store.current()) == before
    # The rest still comes from the base, and later batches land on both.
    assert buckets_read(store.records()) == set(range(16))
    store.apply(lines, 2, F.col(ARRIVAL))
    assert merged_dict(store.current()) == expected_merge()
    assert merged_dict(current_records(store.records(before=2))) == before
    assert store.compact() == 2 and merged_dict(store.current()) == expected_merge()


def test_leftovers_of_a_crashed_batch_are_invisible(spark, workdir):
    store = DrawingStore(spark, os.path.join(workdir, "store"))
    store.create(read_table(spark, tables(SCALE), "drawings", arrival=True), F.col(ARRIVAL))
    lines = read_table(spark, tables(SCALE), "drawing_lines", arrival=True)
    # Made-up leftovers of an attempt that died before its commit: staged rows for batch 1.
    staged = os.path.join(store.batches_path, ".spark-staging-crashed", "batch_id=1")
    bogus = store.records().limit(5).withColumn("word", F.lit("never committed"))
    bogus.write.parquet(staged)
    # The same in the batch's own folder, without the marker that a finished write leaves.
    bogus.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.batches_path}/batch_id=1")
    assert store.applied_batches() == set()
    assert store.current().where("word = 'never committed'").count() == 0
    store.apply(lines, 1, F.col(ARRIVAL))
    assert merged_dict(store.current()) == expected_merge()


def test_history_is_the_same_in_several_runs(spark, workdir):
    lines = read_table(spark, tables("odd"), "drawing_batches")
    whole = batches.drawing_history(spark, tables("odd"))
    path = os.path.join(workdir, "history")
    for upto in (3, 4, 8, 8):  # every run opens the history anew; the last one has nothing to do
        DrawingHistory(spark, path).apply(lines.where(F.col("batch") <= upto))
    got = DrawingHistory(spark, path).read()
    assert sorted(map(repr, got.collect())) == sorted(map(repr, whole.collect()))
    assert got.where("valid_to IS NULL").count() == got.select("key_id").distinct().count()
    quarantined = spark.read.parquet(f"{path}/quarantine")
    report = batches.batch_load_report(spark, tables("odd")).collect()
    assert quarantined.count() == sum(r.quarantined + r.unclean for r in report)
