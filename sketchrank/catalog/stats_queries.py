"""Queries over the shape listings (``drawing_shapes``) and stroke statistics
(``drawing_stats``), both all-text CSV exports, and their reconciliation with drawings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.catalog.sql_rules import CLEAN, RECOGNIZED, TYPED_STATS, q5
from sketchrank.functions.geometry import n_strokes
from sketchrank.functions.stats_typing import stats_number
from sketchrank.operators.cleaning import clean_records
from sketchrank.operators.duplicates import differing_values, one_sided_keys, repeated_keys
from sketchrank.operators.stats import avg_strokes_by_country as avg_by_country
from sketchrank.operators.stats import join_shapes_stats, typed_stats as type_stats
from sketchrank.plans import drawing_jobs
from sketchrank.config import scratch_path
from sketchrank.sources.sinks import count_report, write_lines
from sketchrank.sources.tables import read_table


def _shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drawing_shapes")


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drawing_stats")


def typed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics with recognized as boolean and Total_Strokes as double (bad values null)."""
    return type_stats(_stats(spark, tables_dir))


TYPED_STATS_SQL = TYPED_STATS


def shapes_stats_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape rows paired with statistics rows of the same key; word from the statistics."""
    return join_shapes_stats(_shapes(spark, tables_dir), _stats(spark, tables_dir))


SHAPES_STATS_JOIN_SQL = """
SELECT s.key_id, s.countrycode, t.word, t.recognized, t.Total_Strokes
FROM drawing_shapes s JOIN drawing_stats t ON s.key_id = t.key_id
"""


def avg_strokes_by_recognition(spark: SparkSession, tables_dir: str, word: str = "kite") -> DataFrame:
    """A word's mean stroke count, recognized and unrecognized: always two rows."""
    return drawing_jobs.avg_strokes_by_recognition(_stats(spark, tables_dir), word)


AVG_STROKES_BY_RECOGNITION_SQL = f"""
WITH t AS ({TYPED_STATS}), f AS (SELECT * FROM (VALUES (true), (false)) v(recognized))
SELECT f.recognized,
  {q5("coalesce((SELECT avg(Total_Strokes) FROM t WHERE t.word = 'kite' AND t.recognized = f.recognized), 0.0)")} AS avg_strokes
FROM f
"""


def avg_strokes_all_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and known recognized value: values counted and their mean (five decimals)."""
    return drawing_jobs.avg_strokes_all_words(_stats(spark, tables_dir))


AVG_STROKES_ALL_WORDS_SQL = f"""
SELECT word, recognized, count(Total_Strokes) AS n_values,
  {q5("coalesce(avg(Total_Strokes), 0.0)")} AS avg_strokes
FROM ({TYPED_STATS}) WHERE word IS NOT NULL AND recognized IS NOT NULL
GROUP BY word, recognized
"""


def avg_strokes_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stroke count per shapes country and recognized value over joined pairs."""
    return avg_by_country(_shapes(spark, tables_dir), type_stats(_stats(spark, tables_dir)))


AVG_STROKES_BY_COUNTRY_SQL = f"""
SELECT s.countrycode, t.recognized, count(t.Total_Strokes) AS n_values, avg(t.Total_Strokes) AS avg_strokes
FROM drawing_shapes s JOIN ({TYPED_STATS}) t ON s.key_id = t.key_id
WHERE s.countrycode IS NOT NULL AND t.recognized IS NOT NULL
GROUP BY s.countrycode, t.recognized
"""


def unrecognized_by_country(spark: SparkSession, tables_dir: str, word: str = "kite", max_strokes: float = 10) -> DataFrame:
    """Per shapes country, a word's unrecognized statistics rows below the stroke bound."""
    return drawing_jobs.unrecognized_by_country(
        _shapes(spark, tables_dir), _stats(spark, tables_dir), word, max_strokes
    )


UNRECOGNIZED_BY_COUNTRY_SQL = f"""
SELECT s.countrycode, count(*) AS n
FROM drawing_shapes s JOIN ({TYPED_STATS}) t ON s.key_id = t.key_id
WHERE t.word = 'kite' AND t.recognized = false AND t.Total_Strokes < 10 AND s.countrycode IS NOT NULL
GROUP BY s.countrycode
"""


def unrecognized_by_country_all_words(spark: SparkSession, tables_dir: str, max_strokes: float = 10) -> DataFrame:
    """Unrecognized statistics rows below the stroke bound per word and shapes country."""
    return drawing_jobs.unrecognized_by_country_all_words(
        _shapes(spark, tables_dir), _stats(spark, tables_dir), max_strokes
    )


UNRECOGNIZED_BY_COUNTRY_ALL_WORDS_SQL = f"""
SELECT t.word, s.countrycode, count(*) AS n
FROM drawing_shapes s JOIN ({TYPED_STATS}) t ON s.key_id = t.key_id
WHERE t.recognized = false AND t.Total_Strokes < 10 AND s.countrycode IS NOT NULL AND t.word IS NOT NULL
GROUP BY t.word, s.countrycode
"""


def country_count_report(spark: SparkSession, tables_dir: str, word: str = "kite", max_strokes: float = 10) -> DataFrame:
    """The unrecognized-by-country counts as ``country,n`` lines, or one line ``0``; the
    lines are also written as text under a fresh folder of the checkpoint directory."""
    report = count_report(unrecognized_by_country(spark, tables_dir, word, max_strokes), "countrycode")
    write_lines(report, scratch_path(spark, "country-report"), single_file=True)
    return report


COUNTRY_COUNT_REPORT_SQL = f"""
WITH c AS ({UNRECOGNIZED_BY_COUNTRY_SQL})
SELECT CAST(row_number() OVER (ORDER BY countrycode COLLATE C) AS INTEGER) AS position,
       countrycode || ',' || CAST(n AS VARCHAR) AS line FROM c
UNION ALL SELECT 1, '0' WHERE NOT EXISTS (SELECT 1 FROM c)
"""


def orphan_drawing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys present in only one of the shape listing and the statistics."""
    return one_sided_keys(
        _shapes(spark, tables_dir), _stats(spark, tables_dir), "key_id", "shapes_only", "stats_only"
    )


ORPHAN_DRAWING_KEYS_SQL = """
SELECT key_id, 'shapes_only' AS side FROM (SELECT key_id FROM drawing_shapes EXCEPT SELECT key_id FROM drawing_stats)
UNION ALL
SELECT key_id, 'stats_only' FROM (SELECT key_id FROM drawing_stats EXCEPT SELECT key_id FROM drawing_shapes)
"""


def repeated_stat_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics keys in two or more rows, and whether those rows are all identical."""
    return repeated_keys(_stats(spark, tables_dir), "key_id")


REPEATED_STAT_KEYS_SQL = """
SELECT key_id, count(*) AS n,
  count(DISTINCT struct_pack(w := word, r := recognized, t := Total_Strokes)) = 1 AS identical
FROM drawing_stats GROUP BY key_id HAVING count(*) >= 2
"""


def shapes_stats_word_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose word differs between shape listing and statistics (distinct pairs)."""
    return differing_values(
        _shapes(spark, tables_dir), _stats(spark, tables_dir), "key_id", "word", "shape_word", "stat_word"
    )


SHAPES_STATS_WORD_MISMATCH_SQL = """
SELECT DISTINCT s.key_id, s.word AS shape_word, t.word AS stat_word
FROM drawing_shapes s JOIN drawing_stats t ON s.key_id = t.key_id
WHERE s.word IS DISTINCT FROM t.word
"""


def stroke_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose recorded stroke count differs from the strokes in the drawing."""
    d = read_table(spark, tables_dir, "drawings").where(F.col("drawing").isNotNull()).select(
        "key_id", n_strokes("drawing").alias("drawing_strokes")
    ).distinct()
    s = _stats(spark, tables_dir).select(
        "key_id", stats_number("Total_Strokes").alias("stats_strokes")
    ).where(F.col("stats_strokes").isNotNull()).distinct()
    return d.join(s, "key_id").where(
        F.col("drawing_strokes").cast("double") != F.col("stats_strokes")
    ).select("key_id", "drawing_strokes", "stats_strokes")


STROKE_COUNT_RECONCILIATION_SQL = f"""
SELECT DISTINCT d.key_id, CAST(len(d.drawing) AS INTEGER) AS drawing_strokes, t.Total_Strokes AS stats_strokes
FROM drawings d JOIN ({TYPED_STATS}) t ON d.key_id = t.key_id
WHERE d.drawing IS NOT NULL AND t.Total_Strokes IS NOT NULL AND CAST(len(d.drawing) AS DOUBLE) <> t.Total_Strokes
"""


def approx_stroke_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: values counted and approximate median and 90th percentile of stroke counts.

    Greenwald-Khanna summaries with rank error at most n / 10000 per word; each returned
    value occurs among the word's values.
    """
    from sketchrank.operators.sketches import approx_quantiles

    t = type_stats(_stats(spark, tables_dir)).where(F.col("word").isNotNull())
    q = approx_quantiles(t, "word", "Total_Strokes", [0.5, 0.9])
    return q.select("word", "n", F.col("q_0").alias("p50"), F.col("q_1").alias("p90"))


def recognition_by_stroke_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and recorded stroke count, the share of clean drawings that were recognized.

    Drawings pair with every statistics row of their key. Each side is first reduced to one
    row per key and value, so repeated keys cost no more than single ones.
    """
    drawings = clean_records(read_table(spark, tables_dir, "drawings")).groupBy("key_id", "word").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("recognized").alias("r"))
    strokes = type_stats(_stats(spark, tables_dir)).where("Total_Strokes IS NOT NULL").groupBy(
        "key_id", F.col("Total_Strokes").alias("strokes")).agg(F.count(F.lit(1)).alias("m"))
    counts = drawings.join(strokes, "key_id").groupBy("word", "strokes").agg(
        F.sum(F.col("n") * F.col("m")).alias("drawings"), F.sum(F.col("r") * F.col("m")).alias("recognized"))
    return counts.withColumn("rate", F.col("recognized") / F.col("drawings"))


RECOGNITION_BY_STROKE_COUNT_SQL = f"""
SELECT d.word, s.Total_Strokes AS strokes, count(*) AS drawings, CAST(count_if(d.r) AS BIGINT) AS recognized,
       count_if(d.r) / count(*) AS rate
FROM (SELECT key_id, word, {RECOGNIZED} AS r FROM drawings WHERE {CLEAN}) d JOIN ({TYPED_STATS}) s ON s.key_id = d.key_id
WHERE s.Total_Strokes IS NOT NULL GROUP BY 1, 2
"""
