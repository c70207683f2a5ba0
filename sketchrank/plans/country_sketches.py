"""How many countries drew a word in any period, from one small summary per word and day.

A summary is a HyperLogLog sketch: it estimates a number of distinct values, and summaries of
several days merge into that of the period. So drawings are read once, when their day's summary
is stored, and never again for a question about a period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^12 registers of a sketch give a standard error of 1.6%.
REGISTERS = 12


def daily_sketches(drawings: DataFrame) -> DataFrame:
    """``word, drawing_date, countries``: the sketch of each word's countries on each day."""
    return drawings.where(F.col("drawing_date").isNotNull()).groupBy("word", "drawing_date").agg(
        F.hll_sketch_agg("countrycode", REGISTERS).alias("countries"))


def countries_until(days: int | None = None) -> Column:
    """The estimated number of countries in the period that ends with a row's day (from the first day if no ``days``)."""
    since = "UNBOUNDED" if days is None else f"INTERVAL '{days - 1}' DAY"
    return F.expr(f"CAST(hll_sketch_estimate(hll_union_agg(countries) OVER (PARTITION BY word ORDER BY drawing_date "
                  f"RANGE BETWEEN {since} PRECEDING AND CURRENT ROW)) AS DOUBLE)")


def countries_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """``word, countries``: the estimated number of countries from one day to another, both included."""
    return sketches.where(F.col("drawing_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("word").agg(
        F.hll_sketch_estimate(F.hll_union_agg("countries")).cast("double").alias("countries"))
