"""Rank files: ``page,rank`` lines without a header, as earlier PageRank steps wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.config import child_names
from sketchrank.functions.stats_typing import trimmed


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page,rank`` lines; page ids are trimmed of white space."""
    df = spark.read.csv(path, schema="page string, rank double")
    return df.select(trimmed("page").alias("page"), "rank")


def read_saved_steps(spark: SparkSession, path: str) -> DataFrame:
    """``page, rank, step`` of every step written as a whole under ``path/step=<n>``."""
    steps = [f"{path}/{name}" for name in child_names(spark, path)
             if name.startswith("step=") and "_SUCCESS" in child_names(spark, f"{path}/{name}")]
    schema = "page string, rank double, step int"
    if not steps:
        return spark.createDataFrame([], schema)
    saved = spark.read.option("basePath", path).csv(steps, schema=schema)
    return saved.select(trimmed("page").alias("page"), "rank", "step")


def snapshot_step(snapshots: DataFrame, which: str = "min") -> DataFrame:
    """Ranks of the smallest (``min``) or largest (``max``) step, page trimmed.

    The step number is found with one small aggregate and used as a literal filter,
    so the scan reads only that step.
    """
    agg = F.min("step") if which == "min" else F.max("step")
    step = snapshots.agg(agg.alias("s")).first()["s"]
    if step is None:
        return snapshots.sparkSession.createDataFrame([], "page string, rank double")
    return snapshots.where(F.col("step") == F.lit(step)).select(
        trimmed("page").alias("page"), "rank"
    )
