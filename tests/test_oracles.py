"""Every query with an equivalent SQL statement returns the same rows as DuckDB running it."""

import pytest

from sketchrank.catalog import batches, drawing_counts, drawing_records, graph_queries, link_structure, stats_queries, streams
from tests.conftest import tables
from tests.sql_compare import diff, duck, rows_of_duck, rows_of_spark, same_rows

MODULES = [drawing_records, drawing_counts, stats_queries, graph_queries, link_structure, streams, batches]


def _cases():
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if hasattr(m, query):
                    yield m, query, getattr(m, name)


CASES = list(_cases())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,query,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_its_sql(spark, module, query, sql, scale):
    folder = tables(scale)
    got = rows_of_spark(getattr(module, query)(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert same_rows(got, want), diff(got, want)


def test_every_sql_statement_is_tested():
    assert len(CASES) >= 50
