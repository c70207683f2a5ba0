"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.config import scratch_path


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node that hangs under another hangs under that one only and holds none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where(
        "hangs + holds > 1 AND hangs > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node with an edge (``a``, ``b``).

    Large-star and small-star steps in turn hang every node under smaller ones until each
    component is a star; both only need the smallest neighbour of a node, which is
    aggregated before the shuffle, so a node with very many edges is no burden. Every
    half step is stored, so the plan does not grow.
    """
    folder = scratch_path(edges.sparkSession, "components")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, step = _stored(edges, folder, "edges"), 0
    while not _are_stars(edges):
        step += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = _stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .where("a <> b").distinct(), folder, f"hung-{step}")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = _stored(edges.join(least, "a").select(F.greatest("b", "least").alias("a"), "least").where("a <> least")
                        .union(least).toDF("a", "b").distinct(), folder, f"edges-{step}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
