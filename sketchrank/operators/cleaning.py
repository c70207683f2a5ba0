"""Record cleaning and data-quality reports over raw drawing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.functions.validation import (
    RULES,
    is_clean,
    recognized_from_text,
    valid_countrycode,
)


def clean_records(df: DataFrame) -> DataFrame:
    """Rows passing all four rules, with ``recognized`` turned into a boolean.

    Nothing is deduplicated and ``timestamp`` and ``drawing`` are not checked.
    """
    return df.where(is_clean()).withColumn("recognized", recognized_from_text("recognized"))


def invalid_reasons(df: DataFrame) -> DataFrame:
    """``key_id, word, rule``: one row per input row and rule it fails."""
    failed = F.filter(
        F.array(*[F.when(~pred(), F.lit(name)) for name, pred in RULES.items()]),
        lambda r: r.isNotNull(),
    )
    return df.select("key_id", "word", F.explode(failed).alias("rule"))


def failure_counts(df: DataFrame) -> DataFrame:
    """``rule, n``: rows failing each rule, the clean rows and the total, in one pass."""
    aggs = [F.count_if(~pred()).alias(name) for name, pred in RULES.items()]
    aggs += [F.count_if(is_clean()).alias("clean"), F.count(F.lit(1)).alias("total")]
    names = list(RULES) + ["clean", "total"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.agg(*aggs).selectExpr(f"stack({len(names)}, {stacked}) AS (rule, n)")


def invalid_country_codes(df: DataFrame) -> DataFrame:
    """``countrycode, n``: each invalid country code value (null included) and its rows."""
    return df.where(~valid_countrycode()).groupBy("countrycode").agg(F.count(F.lit(1)).alias("n"))
