"""Streaming reads of Parquet tables, in file order, with each row's arrival position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sketchrank.config import is_file
from sketchrank.sources.tables import with_arrival


def _stream_path(spark: SparkSession, path: str) -> str:
    # The streaming file source lists a directory; a single file is addressed by a glob
    # that matches only itself.
    if is_file(spark, path) and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet files at ``path`` (a file or a folder), adding ``arrival``.

    Each micro-batch takes up to ``max_files_per_trigger`` files.
    """
    schema = spark.read.parquet(path).schema
    df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(_stream_path(spark, path))
    )
    return with_arrival(df)
