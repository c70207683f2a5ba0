"""sketchrank: Spark jobs over pen-stroke drawing records and page-link graphs.

The library is a set of plain functions from DataFrames to DataFrames, built from
Spark's built-in expressions so that Catalyst can push filters into scans, prune
columns and fuse the work into whole-stage code generation.

Subpackages:

* ``functions`` - column expressions (validation rules, typing, dates, geometry, rounding)
* ``sources``   - readers and writers (NDJSON, header CSV, edge lists, rank files, text sinks)
* ``operators`` - reusable DataFrame transforms (cleaning, counting, joins, graph steps, sketches)
* ``plans``     - end-to-end jobs composed from operators (recognition counts, PageRank, merges)
* ``streaming`` - Structured Streaming versions of the counting, dedup and upsert jobs
* ``catalog``   - named queries over a folder of tables, each ``(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"
