"""The four drawing jobs, as DataFrame pipelines, plus their all-words forms.

* recognition counts: of a word's clean drawings, how many were recognized, and how many
  were unrecognized on a weekend
* country counts: per country, a word's drawings that start beyond a distance
* average strokes: a word's mean stroke count, recognized and unrecognized
* unrecognized by country: a word's unrecognized drawings below a stroke bound, per country
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.functions.numeric import q5
from sketchrank.functions.validation import is_clean
from sketchrank.operators.cleaning import clean_records
from sketchrank.operators.drawings import (
    count_by,
    filter_start_beyond,
    filter_word,
    label_outcome,
)
from sketchrank.operators.stats import count_pairs_by_country, typed_stats, unrecognized_below


def recognition_counts(drawings: DataFrame, word: str) -> DataFrame:
    """``outcome, n`` for one word: zero to two rows, ``Recognized`` and ``notRecognized``."""
    return count_by(label_outcome(filter_word(clean_records(drawings), word)), "outcome")


def recognition_counts_all_words(drawings: DataFrame) -> DataFrame:
    """``word, outcome, n`` for every clean word in one pass."""
    return count_by(label_outcome(clean_records(drawings)), "word", "outcome")


def country_counts_by_distance(drawings: DataFrame, word: str, distance: float, clean: bool = False) -> DataFrame:
    """``countrycode, n``: a word's drawings starting strictly beyond ``distance``.

    No cleaning by default; ``clean=True`` first keeps only clean records. Null country
    codes are dropped; dirty codes are groups of their own.
    """
    df = drawings.where(is_clean()) if clean else drawings
    df = filter_start_beyond(filter_word(df, word).where(F.col("countrycode").isNotNull()), distance)
    return count_by(df, "countrycode")


def country_counts_all_words(drawings: DataFrame, distance: float) -> DataFrame:
    """``word, countrycode, n``: drawings starting beyond ``distance`` per word and country."""
    df = drawings.where(F.col("word").isNotNull() & F.col("countrycode").isNotNull())
    return count_by(filter_start_beyond(df, distance), "word", "countrycode")


def avg_strokes_by_recognition(stats: DataFrame, word: str) -> DataFrame:
    """``recognized, avg_strokes``: always two rows, true first; 0.0 for an empty side.

    One scan: both means come from one conditional aggregate.
    """
    t = typed_stats(stats).where(F.col("word") == F.lit(word))
    agg = t.agg(
        F.avg(F.when(F.col("recognized"), F.col("Total_Strokes"))).alias("t"),
        F.avg(F.when(~F.col("recognized"), F.col("Total_Strokes"))).alias("f"),
    )
    return agg.selectExpr("stack(2, true, t, false, f) AS (recognized, avg)").select(
        "recognized", q5(F.coalesce(F.col("avg"), F.lit(0.0))).alias("avg_strokes")
    )


def avg_strokes_all_words(stats: DataFrame) -> DataFrame:
    """``word, recognized, n_values, avg_strokes`` for every word and known flag."""
    t = typed_stats(stats).where(F.col("word").isNotNull() & F.col("recognized").isNotNull())
    agg = t.groupBy("word", "recognized").agg(
        F.count("Total_Strokes").alias("n_values"), F.avg("Total_Strokes").alias("avg")
    )
    return agg.select(
        "word", "recognized", "n_values", q5(F.coalesce(F.col("avg"), F.lit(0.0))).alias("avg_strokes")
    )


def unrecognized_by_country(shapes: DataFrame, stats: DataFrame, word: str, max_strokes: float) -> DataFrame:
    """``countrycode, n``: a word's unrecognized shape/statistics pairs below the bound."""
    rows = unrecognized_below(typed_stats(stats), max_strokes, word)
    return count_pairs_by_country(shapes, rows).select("countrycode", "n")


def unrecognized_by_country_all_words(shapes: DataFrame, stats: DataFrame, max_strokes: float) -> DataFrame:
    """``word, countrycode, n`` for every non-null statistics word."""
    rows = unrecognized_below(typed_stats(stats), max_strokes).where(F.col("word").isNotNull())
    return count_pairs_by_country(shapes, rows, "word").select("word", "countrycode", "n")
