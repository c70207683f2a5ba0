"""Stroke statistics and their join with shape listings.

Both inputs are header CSV with every column a string. A shape row pairs with every
statistics row of the same ``key_id`` text, so repeated keys multiply. Counting jobs do
not materialize those pairs: each side is first reduced to one row per key and group
with a count (and a sum where needed), and the reduced sides are joined. The result
equals the count over pairs, while a key repeated millions of times costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.functions.stats_typing import stats_flag, stats_number


def typed_stats(stats: DataFrame) -> DataFrame:
    """``word, recognized, key_id, Total_Strokes`` with boolean and double types."""
    return stats.select(
        "word",
        stats_flag("recognized").alias("recognized"),
        "key_id",
        stats_number("Total_Strokes").alias("Total_Strokes"),
    )


def join_shapes_stats(shapes: DataFrame, stats: DataFrame) -> DataFrame:
    """Inner join on ``key_id`` text; ``word`` and the rest come from the statistics."""
    return shapes.select("key_id", "countrycode").join(
        stats.select("key_id", "word", "recognized", "Total_Strokes"), "key_id", "inner"
    )


def shape_counts(shapes: DataFrame) -> DataFrame:
    """``key_id, countrycode, c_shape``: shape rows per key and non-null country."""
    return (
        shapes.where(F.col("countrycode").isNotNull() & F.col("key_id").isNotNull())
        .groupBy("key_id", "countrycode")
        .agg(F.count(F.lit(1)).alias("c_shape"))
    )


def filter_strokes_below(typed: DataFrame, max_strokes: float) -> DataFrame:
    """Typed statistics rows whose stroke count is strictly below ``max_strokes``."""
    return typed.where(F.col("Total_Strokes") < F.lit(float(max_strokes)))


def count_known_countries(pairs: DataFrame) -> DataFrame:
    """``countrycode, n``: joined rows per non-null country code."""
    return pairs.groupBy("countrycode").agg(F.count("countrycode").alias("n")).where(F.col("n") > 0)


def avg_strokes(typed: DataFrame) -> DataFrame:
    """``avg_strokes``: mean of non-null stroke counts, 0.0 when there are none."""
    return typed.agg(F.coalesce(F.avg("Total_Strokes"), F.lit(0.0)).alias("avg_strokes"))


def unrecognized_below(typed: DataFrame, max_strokes: float, word: str | None = None) -> DataFrame:
    """Typed statistics rows that are unrecognized and strictly below ``max_strokes``."""
    cond = (F.col("recognized") == F.lit(False)) & (F.col("Total_Strokes") < F.lit(float(max_strokes)))
    if word is not None:
        cond = cond & (F.col("word") == F.lit(word))
    return typed.where(cond)


def count_pairs_by_country(shapes: DataFrame, stats_rows: DataFrame, *stat_keys: str) -> DataFrame:
    """``stat_keys..., countrycode, n``: shape/statistics pairs per group, pre-aggregated."""
    s = stats_rows.groupBy("key_id", *stat_keys).agg(F.count(F.lit(1)).alias("c_stat"))
    joined = shape_counts(shapes).join(s, "key_id")
    return joined.groupBy(*stat_keys, "countrycode").agg(
        F.sum(F.col("c_shape") * F.col("c_stat")).alias("n")
    )


def avg_strokes_by_country(shapes: DataFrame, typed: DataFrame) -> DataFrame:
    """``countrycode, recognized, n_values, avg_strokes`` over shape/statistics pairs."""
    s = (
        typed.where(F.col("recognized").isNotNull())
        .groupBy("key_id", "recognized")
        .agg(
            F.count("Total_Strokes").alias("nv"),
            F.coalesce(F.sum("Total_Strokes"), F.lit(0.0)).alias("sv"),
        )
    )
    joined = shape_counts(shapes).join(s, "key_id")
    agg = joined.groupBy("countrycode", "recognized").agg(
        F.sum(F.col("c_shape") * F.col("nv")).alias("n_values"),
        F.sum(F.col("c_shape") * F.col("sv")).alias("sum_strokes"),
    )
    return agg.select(
        "countrycode",
        "recognized",
        F.col("n_values").cast("bigint").alias("n_values"),
        F.when(F.col("n_values") > 0, F.col("sum_strokes") / F.col("n_values")).alias("avg_strokes"),
    )
