"""Filters, derived columns and counts over drawing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.functions.dates import day_name, drawing_date, is_weekend
from sketchrank.functions.geometry import origin_distance, start_x, start_y

RECOGNIZED_LABEL = "Recognized"
UNRECOGNIZED_WEEKEND_LABEL = "notRecognized"


def filter_word(df: DataFrame, word: str) -> DataFrame:
    """Exact, case-sensitive, untrimmed word match."""
    return df.where(F.col("word") == F.lit(word))


def filter_recognized(df: DataFrame, flag: bool) -> DataFrame:
    """Recognized (``True``) or unrecognized (``False``) rows; null is neither."""
    return df.where(F.col("recognized") == F.lit(flag))


def with_drawing_date(df: DataFrame) -> DataFrame:
    """Add ``drawing_date`` and ``day_name`` from the timestamp text."""
    return df.withColumn("drawing_date", drawing_date("timestamp")).withColumn(
        "day_name", day_name("drawing_date")
    )


def filter_weekend(df: DataFrame) -> DataFrame:
    """Rows whose date is a Saturday or Sunday; rows without a date drop."""
    return df.where(is_weekend(drawing_date("timestamp")))


def with_start_point(df: DataFrame) -> DataFrame:
    """Add ``x0, y0``: first point of the first stroke, both null when absent."""
    return df.withColumn("x0", start_x("drawing")).withColumn("y0", start_y("drawing"))


def with_origin_distance(df: DataFrame) -> DataFrame:
    """Add ``x0, y0, origin_distance``."""
    return with_start_point(df).withColumn("origin_distance", origin_distance("x0", "y0"))


def filter_start_beyond(df: DataFrame, distance: float) -> DataFrame:
    """Rows whose first point is strictly farther than ``distance`` from the origin."""
    return df.where(origin_distance(start_x("drawing"), start_y("drawing")) > F.lit(float(distance)))


def outcome() -> F.Column:
    """``Recognized`` on any day, ``notRecognized`` on a weekend, else null.

    Expects ``recognized`` as a boolean (after cleaning).
    """
    weekend = is_weekend(drawing_date("timestamp"))
    return F.when(F.col("recognized"), F.lit(RECOGNIZED_LABEL)).when(
        ~F.col("recognized") & weekend, F.lit(UNRECOGNIZED_WEEKEND_LABEL)
    )


def label_outcome(df: DataFrame) -> DataFrame:
    """Add ``outcome`` and drop rows that get none."""
    return df.withColumn("outcome", outcome()).where(F.col("outcome").isNotNull())


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """``keys..., n``: rows per group; empty groups are absent."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def recognition_split(df: DataFrame, *keys: str) -> DataFrame:
    """``keys..., drawings, recognized, unrecognized`` over rows with a boolean flag."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("drawings"),
        F.count_if(F.col("recognized")).alias("recognized"),
        F.count_if(~F.col("recognized")).alias("unrecognized"),
    )
