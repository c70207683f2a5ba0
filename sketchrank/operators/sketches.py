"""Approximate aggregates with bounded memory per group.

* distinct counts: HyperLogLog++ (``approx_count_distinct``)
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), which return values
  that occur in the data
* frequent items: the frequent-items sketch behind ``approx_top_k``, merged partially
  across tasks before the final combine
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """``group, distinct``: distinct values of ``value`` per group, relative standard deviation ``rsd``."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias("distinct"))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """``group, n, q_0 ...``: rank error of each quantile at most ``n / accuracy``."""
    pct = F.percentile_approx(value, probs, accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_q")
    )
    return agg.select(group, "n", *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(probs))])


def frequent_items(df: DataFrame, item: str, support: float, max_items: int = 10000) -> DataFrame:
    """``item, n_estimate``: items whose estimated share is at least ``support``.

    One pass computes the total and a frequent-items sketch together. The sketch keeps
    at most ``max_items`` counters per task, so memory does not grow with the data.
    """
    k = max(1, int(1.0 / support) + 1)
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        F.call_function("approx_top_k", F.col(item), F.lit(k), F.lit(max_items)).alias("_top"),
    )
    hits = agg.select("_total", F.explode("_top").alias("_t"))
    return hits.select(
        F.col("_t.item").alias(item), F.col("_t.count").cast("double").alias("n_estimate"), "_total"
    ).where(F.col("n_estimate") >= F.lit(support) * F.col("_total")).drop("_total")
