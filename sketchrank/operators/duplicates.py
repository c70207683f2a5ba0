"""Repeats and conflicts among records.

Whole rows, drawings included, are compared through a SHA-256 digest of their JSON
form, so that grouping shuffles 32 bytes per row instead of every stroke. JSON keeps
field names, so a null in one field never equals a value in another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_digest(*cols: str) -> Column:
    """SHA-256 of the named columns as one JSON object (nulls stay distinct from values)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def duplicate_rows(df: DataFrame, shown: list[str], hidden: list[str]) -> DataFrame:
    """``shown..., copies``: full rows seen at least twice; ``hidden`` columns compared by digest."""
    keyed = df.select(*shown, content_digest(*hidden).alias("_d"))
    counts = keyed.groupBy(*shown, "_d").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2).drop("_d")


def conflicting_keys(df: DataFrame, key: str, others: list[str]) -> DataFrame:
    """``key, rows, versions``: keys seen with at least two distinct contents."""
    versions = df.groupBy(key, content_digest(*others).alias("_d")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_key = versions.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("versions") >= 2)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``key, n, identical``: keys in two or more rows; identical when all rows are equal.

    Equality is tested with the smallest and largest whole-row digest per key, which
    aggregates partially, so a very frequent key is cheap.
    """
    others = [c for c in df.columns if c != key]
    d = content_digest(key, *others)
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min(d).alias("_lo"), F.max(d).alias("_hi")
    )
    return per_key.where(F.col("n") >= 2).select(
        key, "n", (F.col("_lo") == F.col("_hi")).alias("identical")
    )


def one_sided_keys(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """``key, side``: distinct keys present in exactly one of the two inputs."""
    both = left.select(F.col(key), F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(F.col(key), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    seen = both.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max("_l").alias("_l"), F.max("_r").alias("_r")
    )
    return seen.where(F.col("_l") + F.col("_r") == 1).select(
        key, F.when(F.col("_l") == 1, F.lit(left_name)).otherwise(F.lit(right_name)).alias("side")
    )


def differing_values(left: DataFrame, right: DataFrame, key: str, value: str, left_name: str, right_name: str) -> DataFrame:
    """``key, left_name, right_name``: distinct value pairs of matching keys that differ.

    Each side is reduced to distinct (key, value) first, so repeated rows never multiply.
    """
    l = left.select(key, F.col(value).alias(left_name)).distinct()
    r = right.select(key, F.col(value).alias(right_name)).distinct()
    return l.join(r, key).where(~F.col(left_name).eqNullSafe(F.col(right_name)))
