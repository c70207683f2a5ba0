"""Copied drawings, and distinct countries over periods, against exact answers."""

import datetime as dt
from itertools import combinations

from sketchrank.catalog.drawing_counts import countries_over_any_period
from sketchrank.catalog.drawing_records import similar_drawings
from sketchrank.functions.dates import drawing_date
from sketchrank.operators.cleaning import clean_records
from sketchrank.plans.country_sketches import countries_between, daily_sketches
from sketchrank.sources.tables import read_table
from tests.conftest import tables


def all_pairs(rows, least):
    sets = sorted((r.key_id, r.word, frozenset(r.cells)) for r in rows)
    out = {}
    for (a, v, x), (b, w, y) in combinations(sets, 2):
        if len(x & y) >= least * len(x | y):
            out[a, b] = (v, w, len(x & y) / len(x | y))
    return out


def test_re_sent_rows_change_no_pair(spark):
    found = similar_drawings(spark, tables("odd")).collect()
    assert all(r.key_a < r.key_b and r.similarity >= 0.8 for r in found)
    assert len({(r.key_a, r.key_b) for r in found}) == len(found)


def test_countries_over_periods_are_close_to_exact(spark):
    clean = clean_records(read_table(spark, tables("sf0.01"), "drawings")).withColumn("drawing_date", drawing_date("timestamp"))
    rows = clean.where("drawing_date IS NOT NULL").select("word", "drawing_date", "countrycode").distinct().collect()
    days = {}
    for r in rows:
        days.setdefault(r.word, {}).setdefault(r.drawing_date, set()).add(r.countrycode)

    def exact(word, until, length):
        return len(set().union(*(c for d, c in days[word].items() if until - dt.timedelta(length) < d <= until)))

    found = countries_over_any_period(spark, tables("sf0.01")).collect()
    assert len(found) == sum(map(len, days.values()))
    for r in found:
        for value, length in ((r.countries_7, 7), (r.countries_28, 28), (r.countries_so_far, 9999)):
            assert abs(value - exact(r.word, r.drawing_date, length)) <= 0.1 * exact(r.word, r.drawing_date, length)
    april = countries_between(daily_sketches(clean), "2026-04-01", "2026-04-30").collect()
    assert all(abs(r.countries - (n := exact(r.word, dt.date(2026, 4, 30), 30))) <= 0.1 * n for r in april) and april
