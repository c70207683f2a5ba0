"""The four drawing jobs end to end from NDJSON and CSV files, and their text outputs."""

import os

import pytest
from pyspark.sql import functions as F

from sketchrank.operators.cleaning import clean_records
from sketchrank.plans import drawing_jobs
from sketchrank.sources import count_report, read_drawings, read_header_csv, write_counts
from tests.fixtures import DRAWINGS_NDJSON, SHAPES_CSV, STATS_CSV, write_text


@pytest.fixture()
def drawings(spark, workdir):
    return read_drawings(spark, write_text(workdir, "drawings.ndjson", DRAWINGS_NDJSON))


@pytest.fixture()
def shapes(spark, workdir):
    return read_header_csv(spark, write_text(workdir, "shapes.csv", SHAPES_CSV))


@pytest.fixture()
def stats(spark, workdir):
    return read_header_csv(spark, write_text(workdir, "stats.csv", STATS_CSV))


def as_dict(df, key="countrycode", value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_clean_records_keeps_expected_rows(drawings):
    keys = sorted(int(r.key_id) for r in clean_records(drawings).collect())
    assert keys == [1, 2, 3, 4, 9, 10, 11, 13]


def test_cleaning_twice_changes_nothing(drawings):
    once = clean_records(drawings)
    twice = clean_records(once.withColumn("recognized", F.col("recognized").cast("string")))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_recognition_counts(drawings):
    assert as_dict(drawing_jobs.recognition_counts(drawings, "kite"), "outcome") == {
        "Recognized": 3, "notRecognized": 2,
    }
    assert drawing_jobs.recognition_counts(drawings, "absent").count() == 0


def test_country_counts_by_distance(drawings):
    assert as_dict(drawing_jobs.country_counts_by_distance(drawings, "kite", 100)) == {
        "DE": 2, "FR": 1, "U5": 1, "US": 2,
    }
    assert as_dict(drawing_jobs.country_counts_by_distance(drawings, "kite", 100, clean=True)) == {"DE": 2, "US": 2}


def test_country_counts_never_grow_with_distance(drawings):
    prev = None
    for d in [0, 50, 99.9, 100, 100.01, 150, 400]:
        cur = as_dict(drawing_jobs.country_counts_by_distance(drawings, "kite", d))
        if prev is not None:
            assert all(cur.get(k, 0) <= v for k, v in prev.items())
            assert set(cur) <= set(prev)
        prev = cur


def test_strict_read_raises(spark, workdir):
    path = write_text(workdir, "bad.ndjson", DRAWINGS_NDJSON)
    with pytest.raises(Exception):
        read_drawings(spark, path, strict=True).collect()


def test_avg_strokes_by_recognition(stats):
    got = [(r.recognized, r.avg_strokes) for r in drawing_jobs.avg_strokes_by_recognition(stats, "kite").collect()]
    assert got == [(True, 5.5), (False, 6.16667)]
    none = [(r.recognized, r.avg_strokes) for r in drawing_jobs.avg_strokes_by_recognition(stats, "absent").collect()]
    assert none == [(True, 0.0), (False, 0.0)]


def test_unrecognized_by_country(shapes, stats):
    assert as_dict(drawing_jobs.unrecognized_by_country(shapes, stats, "kite", 10)) == {"DE": 1, "FR": 2, "US": 1}
    assert drawing_jobs.unrecognized_by_country(shapes, stats, "kite", 1).count() == 0


def test_count_report_lines(shapes, stats):
    rep = count_report(drawing_jobs.unrecognized_by_country(shapes, stats, "kite", 10))
    assert [tuple(r) for r in rep.orderBy("position").collect()] == [(1, "DE,1"), (2, "FR,2"), (3, "US,1")]
    empty = count_report(drawing_jobs.unrecognized_by_country(shapes, stats, "kite", 1))
    assert [tuple(r) for r in empty.collect()] == [(1, "0")]


def test_write_counts_in_key_order_and_refuses_existing(drawings, workdir):
    counts = drawing_jobs.recognition_counts(drawings, "kite")
    out = os.path.join(workdir, "out")
    write_counts(counts, "outcome", out)
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(out, part[0])) as f:
        assert f.read() == "Recognized\t3\nnotRecognized\t2\n"
    with pytest.raises(Exception):
        write_counts(counts, "outcome", out)


def test_all_words_forms_agree_with_single_word(drawings, shapes, stats):
    all_words = drawing_jobs.recognition_counts_all_words(drawings).where("word = 'kite'").drop("word")
    assert sorted(all_words.collect()) == sorted(drawing_jobs.recognition_counts(drawings, "kite").collect())
    per_country = drawing_jobs.unrecognized_by_country_all_words(shapes, stats, 10).where("word = 'kite'").drop("word")
    assert sorted(per_country.collect()) == sorted(drawing_jobs.unrecognized_by_country(shapes, stats, "kite", 10).collect())
