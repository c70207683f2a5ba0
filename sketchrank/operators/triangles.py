"""How closely knit the neighbourhoods of a link graph are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.config import scratch_path


def link_triangles(edges: DataFrame) -> DataFrame:
    """``page, neighbours, triangles, clustering`` for every page that an edge names.

    Pages joined by an edge in either direction are neighbours; a triangle is three pages that
    all are. Each pair of neighbours is kept once, at the page with fewer neighbours. No page
    keeps more than the square root of twice the number of pairs, so not even a hub has many
    pairs of neighbours to look up.
    """
    folder = scratch_path(edges.sparkSession, "triangles")
    pairs = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    pairs.write.parquet(f"{folder}/pairs")
    pairs = edges.sparkSession.read.parquet(f"{folder}/pairs")
    neighbours = pairs.select(F.explode(F.array("a", "b")).alias("page")).groupBy("page").agg(F.count("*").alias("neighbours"))
    size = lambda name: neighbours.select(F.col("page").alias(name), F.struct("neighbours", "page").alias(f"size_{name}"))
    ordered = pairs.join(size("a"), "a").join(size("b"), "b").select(
        F.least("size_a", "size_b").alias("low"), F.greatest("size_a", "size_b").alias("high"))
    ordered.write.parquet(f"{folder}/ordered")
    ordered = edges.sparkSession.read.parquet(f"{folder}/ordered")
    corners = (ordered.join(ordered.toDF("low", "top"), "low").where("high < top")
               .join(ordered.toDF("high", "top"), ["high", "top"]))
    triangles = corners.select(F.explode(F.array("low.page", "high.page", "top.page")).alias("page")).groupBy("page").agg(
        F.count("*").alias("triangles"))
    pages = edges.select(F.explode(F.array("src", "dst")).alias("page")).distinct()
    counted = pages.join(neighbours, "page", "left").join(triangles, "page", "left").fillna(0, ["neighbours", "triangles"])
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counted.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / possible))
