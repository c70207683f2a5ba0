"""Queries without an equivalent SQL statement, checked against brute-force versions over the tables."""

import datetime as dt
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sketchrank.catalog import drawing_counts, drawing_records, stats_queries
from tests.conftest import tables

SCALE = "sf0.01"


def rows_in_order(name, scale=SCALE):
    return pq.read_table(f"{tables(scale)}/{name}.parquet").to_pylist()


def clean(r):
    ok = lambda v, p: v is not None and re.fullmatch(p, v, flags=re.ASCII) is not None
    return (
        ok(r["word"], r"[ A-Za-z]+") and ok(r["countrycode"], r"[A-Z]{2}") and ok(r["key_id"], r"[0-9]{16}")
        and r["recognized"] is not None and r["recognized"].lower() in ("true", "false")
    )


def freeze(v):
    return tuple(freeze(x) for x in v) if isinstance(v, list) else v


@pytest.mark.parametrize("scale", [SCALE, "odd"])
def test_dedup_keeps_last_arrival(spark, scale):
    latest = {}
    for r in rows_in_order("drawings", scale):
        latest[r["key_id"]] = r
    got = {r.key_id: r for r in drawing_records.dedup_drawings(spark, tables(scale)).collect()}
    assert set(got) == set(latest)
    for k, r in latest.items():
        g = got[k]
        assert (g.word, g.countrycode, g.timestamp, g.recognized, freeze(g.drawing)) == (
            r["word"], r["countrycode"], r["timestamp"], r["recognized"], freeze(r["drawing"]))


def parse_event(ts):
    if ts is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC", ts):
        return None
    body = ts[:-4]
    try:
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in body else "%Y-%m-%d %H:%M:%S"
        return dt.datetime.strptime(body, fmt).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def test_late_drawings_match_running_maximum(spark):
    want, seen = [], None
    for r in rows_in_order("drawings"):
        t = parse_event(r["timestamp"])
        if t is None:
            continue
        if seen is not None and (seen - t).total_seconds() > 3600:
            want.append((r["key_id"], round((seen - t).total_seconds(), 6)))
        seen = t if seen is None or t > seen else seen
    got = [(r.key_id, round(r.late_seconds, 6)) for r in drawing_records.late_drawings(spark, tables(SCALE)).collect()]
    assert Counter(got) == Counter(want)
    assert len(want) > 0


def test_late_drawings_span_several_chunks(spark, monkeypatch):
    whole = Counter(tuple(r) for r in drawing_records.late_drawings(spark, tables(SCALE)).collect())
    monkeypatch.setattr(drawing_records, "LATE_CHUNK_ROWS", 97)
    chunked = Counter(tuple(r) for r in drawing_records.late_drawings(spark, tables(SCALE)).collect())
    assert chunked == whole


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_is_reproducible_and_within_bounds(spark, scale):
    a = drawing_records.sample_drawings_by_word(spark, tables(scale))
    rows = a.collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, drawing_records.sample_drawings_by_word(spark, tables(scale)).collect()))
    per_word = Counter(r["word"] for r in rows_in_order("drawings", scale) if clean(r))
    got = Counter(r.word for r in rows)
    for w, m in per_word.items():
        assert abs(got.get(w, 0) - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1, w
    other = drawing_records.sample_drawings_by_word(spark, tables(scale), seed=8)
    assert sorted(map(repr, rows)) != sorted(map(repr, other.collect()))


def test_approx_distinct_countries_within_ten_percent(spark):
    exact = {}
    for r in rows_in_order("drawings"):
        if clean(r):
            exact.setdefault(r["word"], set()).add(r["countrycode"])
    got = {r.word: r.distinct_countries for r in drawing_counts.approx_distinct_countries_per_word(spark, tables(SCALE)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[w] - len(c)) <= 0.1 * len(c) for w, c in exact.items())


def test_approx_top_words_thresholds(spark):
    counts = Counter(r["word"] for r in rows_in_order("drawings") if clean(r))
    n = sum(counts.values())
    got = {r.word: r.n_estimate for r in drawing_counts.approx_top_words(spark, tables(SCALE)).collect()}
    assert {w for w, c in counts.items() if c >= 0.02 * n} <= set(got)
    assert not {w for w in got if counts[w] < 0.01 * n}
    assert all(abs(got[w] - counts[w]) <= 0.001 * n for w in got)


def test_approx_stroke_quantiles_rank_error(spark):
    values = {}
    for r in rows_in_order("drawing_stats"):
        t = (r["Total_Strokes"] or "").strip(" \t\r\n\f\v")
        if r["word"] is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            continue
        v = float(t)
        if math.isfinite(v):
            values.setdefault(r["word"], []).append(v)
    got = {r.word: r for r in stats_queries.approx_stroke_quantiles(spark, tables(SCALE)).collect()}
    assert set(got) == set(values)
    for w, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[w].n == n
        for p, q in ((0.5, got[w].p50), (0.9, got[w].p90)):
            assert q in vs
            target, slack = p * n, math.ceil(0.01 * n)
            lo, hi = vs.index(q), n - 1 - vs[::-1].index(q)
            assert lo - slack <= target <= hi + 1 + slack


def test_sample_does_not_depend_on_where_the_table_lies(spark, workdir):
    import os
    import shutil

    shutil.copy(os.path.join(tables("sf0.01"), "drawings.parquet"), workdir)
    keys = lambda folder: sorted(r.key_id for r in drawing_records.sample_drawings_by_word(spark, folder).select("key_id").collect())
    assert keys(workdir) == keys(tables("sf0.01")) != []
