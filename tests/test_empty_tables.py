"""Every query runs on empty tables and gives the empty-input answers."""

import os

import pyarrow.parquet as pq
import pytest

from sketchrank.catalog import batches, drawing_counts, drawing_records, graph_queries, link_structure, stats_queries, streams
from tests.conftest import tables
from tests.sql_compare import duck, rows_of_duck, rows_of_spark, same_rows

TABLES = ["drawings", "drawing_lines", "drawing_shapes", "drawing_stats", "link_lines", "rank_snapshots",
          "drawing_batches"]
MODULES = [drawing_records, drawing_counts, stats_queries, graph_queries, link_structure, batches, streams]
# Learning needs at least one labelled drawing, so the classifier is not run here.
SKIP = {"recognition_classifier"}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for t in TABLES:
        table = pq.read_table(os.path.join(tables("sf0.001"), f"{t}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(folder, f"{t}.parquet"))
    return folder


def query_functions():
    for m in MODULES:
        for name in sorted(dir(m)):
            f = getattr(m, name)
            if callable(f) and not name.startswith("_") and getattr(f, "__module__", "") == m.__name__ \
                    and f.__code__.co_varnames[:2] == ("spark", "tables_dir") and name not in SKIP:
                yield m, name


CASES = list(query_functions())


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_on_empty_tables(spark, empty_dir, module, name):
    got = rows_of_spark(getattr(module, name)(spark, empty_dir))
    sql = getattr(module, f"{name.upper()}_SQL", None)
    if sql is not None:
        assert same_rows(got, rows_of_duck(duck(empty_dir), sql))
    expected = {
        "validation_failure_counts": sorted([("word", 0), ("countrycode", 0), ("key_id", 0), ("recognized", 0), ("clean", 0), ("total", 0)], key=repr),
        "country_count_report": [(1, "0")],
        "avg_strokes_by_recognition": sorted([(True, 0.0), (False, 0.0)], key=repr),
        "check_convergence": [(0, 0, True)],
        "link_graph_profile": [(0, 0, 0, 0, 0, 0, 0, 0, 0, 0)],
    }
    if name in expected:
        assert got == expected[name]
    elif name not in ("pagerank_convergence_history",):
        assert got == [], got


def test_every_query_is_covered():
    assert len(CASES) >= 70
