"""Named queries over a folder of Parquet tables.

Each query is a function ``(spark, tables_dir, **params) -> DataFrame`` reading the
tables it needs from ``tables_dir`` (``<name>.parquet`` each). Queries that a single SQL
statement can state carry that statement as a module constant ``<NAME>_SQL``, written
for DuckDB over views named like the tables; the test suite compares both.
"""
