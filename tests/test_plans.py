"""Physical plans: pushdown, pruning, one scan, no Python in the hot path, bounded loops."""

import re

import pytest
from pyspark.sql import functions as F

from sketchrank.catalog import drawing_counts, drawing_records, graph_queries, stats_queries
from sketchrank.operators import graph
from sketchrank.plans import pagerank as pr
from sketchrank.sources.tables import read_table
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The adaptive plan as executed (without its initial form)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


MODULES = [drawing_records, drawing_counts, stats_queries, graph_queries]
CHEAP = [(m, n) for m in MODULES for n in dir(m)
         if n.endswith("_SQL") and not n.startswith("_") and hasattr(m, n[:-4].lower())]


@pytest.mark.parametrize("module,name", CHEAP, ids=[n for _, n in CHEAP])
def test_no_python_evaluation(spark, module, name):
    df = getattr(module, name[:-4].lower())(spark, tables("sf0.001"))
    text = plan(df)
    assert not any(node in text for node in PYTHON_NODES), text


def test_word_filter_and_columns_reach_the_scan(spark):
    text = plan(drawing_counts.recognition_counts(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,kite)" in text
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "drawing" not in schema


def test_distance_job_reads_only_needed_columns(spark):
    text = plan(drawing_counts.country_counts_by_distance(spark, tables("sf0.001")))
    schema = re.search(r"ReadSchema: (struct<.*>)", text).group(1)
    assert "key_id" not in schema and "recognized" not in schema and "timestamp" not in schema
    assert "EqualTo(word,kite)" in text


def test_average_strokes_scans_once(spark):
    text = plan(stats_queries.avg_strokes_by_recognition(spark, tables("sf0.001")))
    assert text.count("FileScan") == 1


def test_pair_counts_do_not_join_raw_rows(spark):
    # Both sides are reduced per key before the join, so repeated keys never multiply rows.
    df = stats_queries.unrecognized_by_country(spark, tables("sf0.001"))
    text = final_plan(df)
    assert text.count("HashAggregate") >= 4


def test_pagerank_plan_does_not_grow(spark):
    edges = graph.parse_link_lines(read_table(spark, tables("sf0.001"), "link_lines"))
    layout = pr.prepare_links(edges)
    sizes = []
    pr.iterate(layout, layout.pages.withColumn("rank", F.lit(1.0)), max_step=6, test_convergence=False,
               on_step=lambda i, r: sizes.append(len(r._jdf.queryExecution().optimizedPlan().toString())))
    assert len(set(sizes)) == 1, sizes


@pytest.mark.parametrize("broadcast", ["10485760", "-1"])
def test_pagerank_step_does_not_shuffle_links_or_ranks(spark, broadcast):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        edges = graph.parse_link_lines(read_table(spark, tables("sf0.01"), "link_lines"))
        layout = pr.prepare_links(edges)
        ranks = layout.store.save(layout.pages.withColumn("rank", F.lit(1.0)), "page", "ranks")
        text = final_plan(pr.step(layout, ranks))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Only the per-target sums are exchanged: links and ranks are bucketed alike.
    assert text.count("Exchange hashpartitioning") == 1, text
    assert "Bucketed: true" in text
