"""Text outputs: ``key<TAB>n`` counts, ``page,rank`` lines and ``country,n`` reports.

All writers refuse an existing output path unless told otherwise, as a MapReduce job
does. Line numbering is computed in a distributed way (``operators.ordering``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.functions.numeric import fixed5
from sketchrank.operators.ordering import with_position


def numbered_lines(df: DataFrame, line: F.Column, order_by: list[str]) -> DataFrame:
    """``position, line`` with positions 1, 2, ... by the given key order."""
    return with_position(df.select(*order_by, line.alias("line")), order_by).select(
        "position", "line"
    )


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``line`` text in ``position`` order; one file when ``single_file``."""
    out = lines.orderBy("position").select("line")
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def write_counts(counts: DataFrame, key: str, path: str, keys: bool = True, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>n`` lines in key order (only ``n`` when ``keys=False``)."""
    line = F.concat_ws("\t", F.col(key), F.col("n").cast("string")) if keys else F.col("n").cast("string")
    write_lines(numbered_lines(counts, line, [key]), path, mode=mode, single_file=True)


def write_ranks(ranks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``page,rank`` lines with five decimals and no header."""
    ranks.select(F.concat_ws(",", F.col("page"), fixed5("rank"))).write.mode(mode).text(path)


def count_report(counts: DataFrame, key: str = "countrycode") -> DataFrame:
    """``key,n`` lines by key order, or the single line ``0`` when there are none."""
    lines = numbered_lines(counts, F.concat_ws(",", F.col(key), F.col("n").cast("string")), [key])
    spark = counts.sparkSession
    empty = spark.range(1).select(
        F.lit(1).alias("position"), F.lit("0").alias("line")
    ).join(lines.select(F.lit(1).alias("position")).limit(1), "position", "left_anti")
    return lines.unionByName(empty)


def save_adjacency(adjacency: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store an adjacency table (``src, links``) once and return the stored table."""
    adjacency.write.mode(mode).parquet(path)
    return adjacency.sparkSession.read.parquet(path)


def with_fixed5(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_text``: the value rounded to five decimals as text (null as 0)."""
    return df.withColumn(f"{column}_text", fixed5(column))
