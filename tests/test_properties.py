"""Properties: cleaning and typing agree with a plain-Python model on generated values,
and results do not depend on ANSI mode, partitioning or the session time zone."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sketchrank.catalog import drawing_counts, stats_queries
from sketchrank.functions import is_clean, recognized_from_text, stats_flag, stats_number
from sketchrank.operators import graph
from sketchrank.plans import pagerank as pr
from tests.conftest import tables

# Generated field values lean towards the edge cases of each rule.
WORDS = st.one_of(st.none(), st.sampled_from(["kite", "Kite", "kite ", " box kite", "kite2", "kàte", "", "\n", "k-i"]),
                  st.text(alphabet="abcXYZ 9_\n\t", max_size=6))
CODES = st.one_of(st.none(), st.sampled_from(["US", "us", "USA", "X9", "US\n", " US", ""]),
                  st.text(alphabet="ABus9\n", max_size=3))
KEYS = st.one_of(st.none(), st.text(alphabet="0123456789a\n", min_size=14, max_size=18))
FLAGS = st.one_of(st.none(), st.sampled_from(["true", "TRUE", "False", "yes", "no", "1", "0", "", " true", "t", "N"]))
NUMBERS = st.one_of(st.none(), st.sampled_from([" 5 ", "7.0", "1e1", "-1", "junk", "", "n/a", "NaN", "inf", ".5", "5.", "1e400"]),
                    st.from_regex(r"\A[ ]?-?[0-9]{1,3}(\.[0-9]{0,2})?([eE]-?[0-9])?[ ]?\Z"))


def py_full(v, pattern):
    return v is not None and re.fullmatch(pattern, v, flags=re.ASCII) is not None


def py_clean(w, c, k, r):
    return (py_full(w, r"[ A-Za-z]+") and py_full(c, r"[A-Z]{2}") and py_full(k, r"[0-9]{16}")
            and r is not None and r.lower() in ("true", "false"))


def py_number(v):
    if v is None:
        return None
    t = v.strip(" \t\r\n\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    x = float(t)
    return x if x not in (float("inf"), float("-inf")) else None


def py_flag(v):
    if v is None:
        return None
    t = v.strip(" \t\r\n\f\v").lower()
    return True if t in ("true", "t", "yes", "y", "1") else False if t in ("false", "f", "no", "n", "0") else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(WORDS, CODES, KEYS, FLAGS, NUMBERS), min_size=1, max_size=40))
def test_rules_agree_with_python_model(spark, rows):
    df = spark.createDataFrame(rows, "word string, countrycode string, key_id string, recognized string, n string")
    got = df.select(is_clean(), recognized_from_text("recognized"), stats_flag("recognized"), stats_number("n")).collect()
    for (w, c, k, r, n), g in zip(rows, got):
        assert g[0] == py_clean(w, c, k, r)
        assert g[1] == ({"true": True, "false": False}.get(r.lower()) if r is not None else None)
        assert g[2] == py_flag(r)
        assert g[3] == py_number(n)


def results(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("ansi,parts,zone", [("false", "1", "UTC"), ("true", "13", "Pacific/Kiritimati"), ("true", "3", "America/Adak")])
def test_results_do_not_depend_on_session_settings(spark, ansi, parts, zone):
    folder = tables("odd")
    queries = [drawing_counts.recognition_counts, drawing_counts.weekday_recognition,
               drawing_counts.country_counts_by_distance, stats_queries.avg_strokes_all_words,
               stats_queries.unrecognized_by_country]
    baseline = [results(q(spark, folder)) for q in queries]
    keys = ["spark.sql.ansi.enabled", "spark.sql.shuffle.partitions", "spark.sql.session.timeZone"]
    old = [spark.conf.get(k) for k in keys]
    try:
        for k, v in zip(keys, [ansi, parts, zone]):
            spark.conf.set(k, v)
        assert [results(q(spark, folder)) for q in queries] == baseline
    finally:
        for k, v in zip(keys, old):
            spark.conf.set(k, v)


def test_every_rank_on_a_cycle_stays_one(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    result = pr.pagerank(edges)
    assert (result.iterations, result.converged) == (1, True)
    assert {r.page: r.rank for r in result.ranks.collect()} == {"a": 1.0, "b": 1.0, "c": 1.0}


def test_ranked_pages_are_exactly_the_sources(spark):
    edges = graph.parse_link_lines(spark.read.parquet(f"{tables('sf0.001')}/link_lines.parquet"))
    ranks = pr.pagerank(edges).ranks
    assert sorted(r.page for r in ranks.collect()) == sorted(r.src for r in edges.select("src").distinct().collect())
    assert ranks.where("rank < 0.15").count() == 0
