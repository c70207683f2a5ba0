"""Pages scored twice: as authorities that good hubs link to, and as hubs that link to good authorities.

The links are stored twice, by source and by target, in the layout that PageRank uses. A half
step then moves only the sums per page, and pages with very many links are spread over all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.plans.pagerank import LinkLayout, along_links, prepare_links, shuffling_into


def hubs_and_authorities(edges: DataFrame, tolerance: float = 1e-6, max_steps: int = 100) -> DataFrame:
    """``page, authority, hub, iterations, converged`` for every page that an edge names.

    A step sums the hub scores over each page's incoming edges, then the new authorities over its
    outgoing ones; the squares of each score add up to 1. Steps run until no score changes by
    ``tolerance`` or more. Repeated edges and self-loops count each time.
    """
    forward = prepare_links(edges)
    backward = prepare_links(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    with shuffling_into(edges.sparkSession, forward.partitions):
        return _score(edges, forward, backward, tolerance, max_steps)


def _score(edges: DataFrame, forward: LinkLayout, backward: LinkLayout, tolerance: float, max_steps: int) -> DataFrame:
    store = forward.store
    pages = store.save(edges.select(F.explode(F.array("src", "dst")).alias("page")).distinct(), "page", "pages")

    def half_step(layout: LinkLayout, scores: DataFrame, old: DataFrame, label: str) -> tuple[DataFrame, float]:
        """The new scores and the largest change."""
        sums = along_links(layout, scores).groupBy("page").agg(F.sum("score").alias("total"))
        joined = pages.join(sums, "page", "left").join(old.withColumnRenamed("score", "old"), "page")
        summed = store.save(joined.select("page", F.coalesce("total", F.lit(0.0)).alias("total"), "old"), "page", label, repartition=False)
        length = math.sqrt(summed.agg(F.sum(F.col("total") * F.col("total"))).first()[0] or 1.0)
        score = F.col("total") / length
        change = summed.agg(F.max(F.abs(score - F.col("old")))).first()[0] or 0.0
        return summed.select("page", score.alias("score")), change

    authority = hub = pages.withColumn("score", F.lit(1.0))
    steps, converged = 0, False
    while steps < max_steps and not converged:
        authority, moved = half_step(forward, hub, authority, "authorities")
        hub, moved_back = half_step(backward, authority, hub, "hubs")
        steps, converged = steps + 1, max(moved, moved_back) < tolerance
        store.release("authorities")
        store.release("hubs")
    return authority.withColumnRenamed("score", "authority").join(hub.withColumnRenamed("score", "hub"), "page").select(
        "page", "authority", "hub", F.lit(steps).alias("iterations"), F.lit(converged).alias("converged"))
