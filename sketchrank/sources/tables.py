"""Parquet tables in a folder, one ``<name>.parquet`` file or directory per table.

Jobs that care about arrival order (latest record per key, late records, streaming
replays) read the order from the scan itself: ``_metadata.file_path`` and
``_metadata.row_index`` give each row's file and position, without a shuffle and
without trusting partition numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Name of the arrival-order column: struct<file: string, row: bigint>, orderable.
ARRIVAL = "arrival"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, arrival: bool = False) -> DataFrame:
    """Read one table; with ``arrival=True`` add the ``arrival`` order column."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if arrival:
        df = with_arrival(df)
    return df


def with_arrival(df: DataFrame) -> DataFrame:
    """Add ``arrival`` = (file path, row index in file) to a file-source DataFrame."""
    return df.withColumn(
        ARRIVAL,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )
