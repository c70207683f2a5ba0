"""Counting queries over the ``drawings`` table: recognition, countries, days, rankings
and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.catalog.sql_rules import CLEAN, DISTANCE, DRAWING_DATE, RECOGNIZED
from sketchrank.functions.dates import day_name, drawing_date, is_weekend
from sketchrank.functions.geometry import signed_area
from sketchrank.functions.validation import is_clean
from sketchrank.operators.cleaning import clean_records
from sketchrank.operators.drawings import count_by, recognition_split
from sketchrank.operators.ordering import top_n, top_n_per_group
from sketchrank.operators.sketches import approx_distinct, frequent_items
from sketchrank.plans import drawing_jobs
from sketchrank.plans.country_sketches import countries_until, daily_sketches
from sketchrank.config import scratch_path
from sketchrank.sources.sinks import numbered_lines, write_lines
from sketchrank.sources.tables import read_table


def _drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drawings")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_records(_drawings(spark, tables_dir))


def recognition_counts(spark: SparkSession, tables_dir: str, word: str = "kite") -> DataFrame:
    """A word's clean drawings: ``Recognized`` (any day) and ``notRecognized`` (weekend)."""
    return drawing_jobs.recognition_counts(_drawings(spark, tables_dir), word)


_OUTCOME_SQL = f"""
SELECT word, CASE WHEN {RECOGNIZED} THEN 'Recognized'
                  WHEN NOT {RECOGNIZED} AND isodow({DRAWING_DATE}) IN (6, 7) THEN 'notRecognized' END AS outcome
FROM drawings WHERE {CLEAN}
"""

RECOGNITION_COUNTS_SQL = f"""
SELECT outcome, count(*) AS n FROM ({_OUTCOME_SQL})
WHERE word = 'kite' AND outcome IS NOT NULL GROUP BY outcome
"""


def recognition_counts_all_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recognition counts of every word in one pass: ``word, outcome, n``."""
    return drawing_jobs.recognition_counts_all_words(_drawings(spark, tables_dir))


RECOGNITION_COUNTS_ALL_WORDS_SQL = f"""
SELECT word, outcome, count(*) AS n FROM ({_OUTCOME_SQL})
WHERE outcome IS NOT NULL GROUP BY word, outcome
"""


def outcome_count_lines(spark: SparkSession, tables_dir: str, word: str = "kite") -> DataFrame:
    """The recognition counts as ``outcome<TAB>n`` lines, numbered in outcome order.

    The lines are also written as one text file under a fresh folder of the checkpoint
    directory (an existing path would be refused).
    """
    counts = recognition_counts(spark, tables_dir, word)
    lines = numbered_lines(counts, F.concat_ws("\t", "outcome", F.col("n").cast("string")), ["outcome"])
    write_lines(lines, scratch_path(spark, "outcome-lines"), single_file=True)
    return lines


OUTCOME_COUNT_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY outcome COLLATE C) AS INTEGER) AS position,
       outcome || chr(9) || CAST(n AS VARCHAR) AS line
FROM ({RECOGNITION_COUNTS_SQL})
"""


def recognition_count_output(spark: SparkSession, tables_dir: str, word: str = "kite") -> DataFrame:
    """The recognition counts as bare numbers, one numbered line per outcome, in outcome order.

    For consumers that expect a file without labels; it is written like ``outcome_count_lines``.
    """
    lines = numbered_lines(recognition_counts(spark, tables_dir, word), F.col("n").cast("string"), ["outcome"])
    write_lines(lines, scratch_path(spark, "outcome-numbers"), single_file=True)
    return lines


RECOGNITION_COUNT_OUTPUT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY outcome COLLATE C) AS INTEGER) AS position, CAST(n AS VARCHAR) AS line
FROM ({RECOGNITION_COUNTS_SQL})
"""


def stroke_direction_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and country, how many clean drawings begin with a clockwise or counterclockwise stroke.

    Habits of drawing a circle differ by country. A first stroke without area is undecided.
    """
    area = signed_area(F.get(F.col("drawing"), 0))
    counts = _clean(spark, tables_dir).select("word", "countrycode", area.alias("area")).groupBy("word", "countrycode").agg(
        F.count(F.lit(1)).alias("drawings"),
        F.count_if(F.col("area") > 0).alias("clockwise"),
        F.count_if(F.col("area") < 0).alias("counterclockwise"),
    )
    turned = F.col("clockwise") + F.col("counterclockwise")
    return counts.withColumn("undecided", F.col("drawings") - turned).withColumn(
        "clockwise_share", F.try_divide("clockwise", turned))


STROKE_DIRECTION_BY_COUNTRY_SQL = f"""
WITH s AS (SELECT word, countrycode, drawing[1][1] AS x, drawing[1][2] AS y FROM drawings WHERE {CLEAN}),
n AS (SELECT *, least(len(x), len(y)) AS n FROM s),
a AS (SELECT word, countrycode, list_sum([CAST(x[i] AS BIGINT) * y[i % n + 1] - CAST(x[i % n + 1] AS BIGINT) * y[i]
                                          FOR i IN range(1, n + 1)]) AS a FROM n),
c AS (SELECT word, countrycode, count(*) AS drawings, CAST(count_if(coalesce(a > 0, false)) AS BIGINT) AS clockwise,
             CAST(count_if(coalesce(a < 0, false)) AS BIGINT) AS counterclockwise FROM a GROUP BY word, countrycode)
SELECT *, drawings - clockwise - counterclockwise AS undecided,
       clockwise / nullif(clockwise + counterclockwise, 0) AS clockwise_share FROM c
"""


def country_counts_by_distance(spark: SparkSession, tables_dir: str, word: str = "kite", distance: float = 100) -> DataFrame:
    """Per country, a word's drawings whose first point lies beyond ``distance``; no cleaning."""
    return drawing_jobs.country_counts_by_distance(_drawings(spark, tables_dir), word, distance)


COUNTRY_COUNTS_BY_DISTANCE_SQL = f"""
SELECT countrycode, count(*) AS n FROM drawings
WHERE word = 'kite' AND countrycode IS NOT NULL AND {DISTANCE} > 100
GROUP BY countrycode
"""


def country_counts_by_distance_clean(spark: SparkSession, tables_dir: str, word: str = "kite", distance: float = 100) -> DataFrame:
    """The country-by-distance count over clean records only."""
    return drawing_jobs.country_counts_by_distance(_drawings(spark, tables_dir), word, distance, clean=True)


COUNTRY_COUNTS_BY_DISTANCE_CLEAN_SQL = f"""
SELECT countrycode, count(*) AS n FROM drawings
WHERE {CLEAN} AND word = 'kite' AND {DISTANCE} > 100
GROUP BY countrycode
"""


def country_counts_all_words(spark: SparkSession, tables_dir: str, distance: float = 100) -> DataFrame:
    """Per word and country, drawings whose first point lies beyond ``distance``."""
    return drawing_jobs.country_counts_all_words(_drawings(spark, tables_dir), distance)


COUNTRY_COUNTS_ALL_WORDS_SQL = f"""
SELECT word, countrycode, count(*) AS n FROM drawings
WHERE word IS NOT NULL AND countrycode IS NOT NULL AND {DISTANCE} > 100
GROUP BY word, countrycode
"""


def _rate(df: DataFrame, key: str) -> DataFrame:
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("drawings"), F.count_if(F.col("recognized")).alias("recognized")
    )
    return agg.withColumn("rate", F.col("recognized") / F.col("drawings"))


def recognition_rate_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each word's clean drawings that were recognized."""
    return _rate(_clean(spark, tables_dir), "word")


RECOGNITION_RATE_BY_WORD_SQL = f"""
SELECT word, count(*) AS drawings, CAST(count_if({RECOGNIZED}) AS BIGINT) AS recognized,
       count_if({RECOGNIZED}) / count(*) AS rate
FROM drawings WHERE {CLEAN} GROUP BY word
"""


def recognition_rate_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each country's clean drawings that were recognized."""
    return _rate(_clean(spark, tables_dir), "countrycode")


RECOGNITION_RATE_BY_COUNTRY_SQL = f"""
SELECT countrycode, count(*) AS drawings, CAST(count_if({RECOGNIZED}) AS BIGINT) AS recognized,
       count_if({RECOGNIZED}) / count(*) AS rate
FROM drawings WHERE {CLEAN} GROUP BY countrycode
"""


def daily_drawing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean drawings per calendar day, split by recognition."""
    d = _clean(spark, tables_dir).withColumn("drawing_date", drawing_date("timestamp"))
    return recognition_split(d.where(F.col("drawing_date").isNotNull()), "drawing_date")


DAILY_DRAWING_COUNTS_SQL = f"""
SELECT d AS drawing_date, count(*) AS drawings,
       CAST(count_if(r) AS BIGINT) AS recognized, CAST(count_if(NOT r) AS BIGINT) AS unrecognized
FROM (SELECT {DRAWING_DATE} AS d, {RECOGNIZED} AS r FROM drawings WHERE {CLEAN})
WHERE d IS NOT NULL GROUP BY d
"""


def weekday_recognition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean dated drawings and recognition per weekday name."""
    d = _clean(spark, tables_dir).withColumn("drawing_date", drawing_date("timestamp"))
    d = d.where(F.col("drawing_date").isNotNull()).select(
        day_name("drawing_date").alias("day_name"),
        is_weekend("drawing_date").alias("weekend"),
        "recognized",
    )
    return recognition_split(d, "day_name", "weekend")


WEEKDAY_RECOGNITION_SQL = f"""
SELECT upper(dayname(d)) AS day_name, isodow(d) IN (6, 7) AS weekend, count(*) AS drawings,
       CAST(count_if(r) AS BIGINT) AS recognized, CAST(count_if(NOT r) AS BIGINT) AS unrecognized
FROM (SELECT {DRAWING_DATE} AS d, {RECOGNIZED} AS r FROM drawings WHERE {CLEAN})
WHERE d IS NOT NULL GROUP BY 1, 2
"""


def country_word_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recognized and unrecognized clean drawings per country and word."""
    return recognition_split(_clean(spark, tables_dir), "countrycode", "word").drop("drawings")


COUNTRY_WORD_MATRIX_SQL = f"""
SELECT countrycode, word, CAST(count_if(r) AS BIGINT) AS recognized,
       CAST(count_if(NOT r) AS BIGINT) AS unrecognized
FROM (SELECT countrycode, word, {RECOGNIZED} AS r FROM drawings WHERE {CLEAN})
GROUP BY countrycode, word
"""


def top_words(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words with the most clean drawings, ties by word."""
    counts = count_by(_clean(spark, tables_dir), "word")
    return top_n(counts, n, [F.col("n").desc(), F.col("word").asc()]).select("position", "word", "n")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word COLLATE C) AS INTEGER) AS position, word, n
FROM (SELECT word, count(*) AS n FROM drawings WHERE {CLEAN} GROUP BY word)
QUALIFY position <= 10
"""


def top_countries_per_word(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """For each word, the ``n`` countries with the most clean drawings of it."""
    counts = count_by(_clean(spark, tables_dir), "word", "countrycode")
    top = top_n_per_group(counts, ["word"], n, [F.col("n").desc(), F.col("countrycode").asc()])
    return top.select("word", "position", "countrycode", "n")


TOP_COUNTRIES_PER_WORD_SQL = f"""
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY n DESC, countrycode COLLATE C) AS INTEGER) AS position,
       countrycode, n
FROM (SELECT word, countrycode, count(*) AS n FROM drawings WHERE {CLEAN} GROUP BY word, countrycode)
QUALIFY position <= 3
"""


def approx_distinct_countries_per_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word, an estimate of its distinct countries among clean drawings (HyperLogLog++)."""
    d = _drawings(spark, tables_dir).where(is_clean())
    return approx_distinct(d, "word", "countrycode", rsd=0.01).withColumnRenamed(
        "distinct", "distinct_countries"
    )


def countries_over_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and day, about how many countries drew it in the 7 and 28 days up to then, and so far.

    One summary per word and day is stored; all periods are answered from these.
    """
    clean = _clean(spark, tables_dir).select("word", "countrycode", drawing_date("timestamp").alias("drawing_date"))
    path = scratch_path(spark, "country-sketches")
    daily_sketches(clean).write.parquet(path)
    return spark.read.parquet(path).select(
        "word", "drawing_date", countries_until(7).alias("countries_7"), countries_until(28).alias("countries_28"),
        countries_until().alias("countries_so_far"))


def recognition_alerts(spark: SparkSession, tables_dir: str, least: float = 3.0) -> DataFrame:
    """Per word and day, whether the recognition rate breaks from that of the 28 days before.

    ``score`` compares the two rates by a test for equal shares: how many standard errors they
    are apart. Days are counted before they are compared, so a word has one row per day at most.
    """
    day = drawing_date("timestamp").alias("drawing_date")
    days = _clean(spark, tables_dir).select("word", day, "recognized").where("drawing_date IS NOT NULL").groupBy(
        "word", "drawing_date").agg(F.count("*").alias("drawings"), F.count_if("recognized").alias("r"))
    before = lambda column: F.expr(
        f"sum({column}) OVER (PARTITION BY word ORDER BY drawing_date RANGE BETWEEN INTERVAL '28' DAY PRECEDING AND INTERVAL '1' DAY PRECEDING)")
    n, r, N, R = map(F.col, ("drawings", "r", "n_before", "r_before"))
    p = (r + R) / (n + N)
    score = F.when((p > 0) & (p < 1), F.round((F.col("rate") - F.col("baseline_rate")) / F.sqrt(p * (1 - p) * (1 / n + 1 / N)), 6)).otherwise(0.0)
    return (days.withColumns({"n_before": before("drawings"), "r_before": before("r")}).where("n_before > 0")
            .withColumns({"rate": r / n, "baseline_rate": R / N}).withColumn("score", score)
            .select("word", "drawing_date", "drawings", "rate", "baseline_rate", "score", (F.abs("score") >= least).alias("alert")))


RECOGNITION_ALERTS_SQL = f"""
WITH d AS (SELECT word, {DRAWING_DATE} AS drawing_date, count(*) AS n, count_if({RECOGNIZED}) AS r FROM drawings
           WHERE {CLEAN} AND {DRAWING_DATE} IS NOT NULL GROUP BY ALL),
w AS (SELECT d.word, d.drawing_date, d.n, d.r, sum(o.n) AS nb, sum(o.r) AS rb
      FROM d JOIN d o ON o.word = d.word AND o.drawing_date BETWEEN d.drawing_date - 28 AND d.drawing_date - 1
      GROUP BY d.word, d.drawing_date, d.n, d.r),
b AS (SELECT *, (r + rb) / (n + nb) AS p FROM w)
SELECT word, drawing_date, n AS drawings, r / n AS rate, rb / nb AS baseline_rate,
       CASE WHEN p > 0 AND p < 1 THEN round((r / n - rb / nb) / sqrt(p * (1 - p) * (1 / n + 1 / nb)), 6) ELSE 0.0 END AS score,
       abs(score) >= 3 AS alert
FROM b
"""


def approx_top_words(spark: SparkSession, tables_dir: str, support: float = 0.015) -> DataFrame:
    """Frequent words among clean drawings from one bounded-memory pass.

    Words are reported when their estimated share reaches ``support`` (1.5% by default):
    words above 2% are always found and words below 1% never are, since the sketch's
    error is far below half a percent.
    """
    d = _drawings(spark, tables_dir).where(is_clean())
    return frequent_items(d, "word", support)
