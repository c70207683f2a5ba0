"""Header CSV inputs (shape listings and stroke statistics).

Every column stays a string: names come from the header, extra columns are kept, and
typing is explicit and lenient downstream (see ``functions.stats_typing``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan CSV files with a header row; every column is read as a string."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)
