"""Record-level queries over the ``drawings`` table: cleaning, quality, derived columns,
repeats, arrival order and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchrank.catalog.sql_rules import CLEAN, DISTANCE, DRAWING_DATE, RECOGNIZED, X0, Y0
from sketchrank.config import scratch_path
from sketchrank.functions.dates import day_name, drawing_date, event_time, is_weekend
from sketchrank.functions.geometry import bbox, n_points, n_strokes, stroke_lengths
from sketchrank.functions.validation import is_clean
from sketchrank.operators import copies
from sketchrank.operators.cleaning import (
    clean_records,
    failure_counts,
    invalid_country_codes as invalid_codes,
    invalid_reasons,
)
from sketchrank.operators.drawings import filter_word, with_origin_distance
from sketchrank.operators.duplicates import conflicting_keys, duplicate_rows
from sketchrank.operators.ink import word_ink
from sketchrank.operators.lookalikes import closest_words
from sketchrank.operators.ordering import latest_per_key
from sketchrank.operators.sampling import bernoulli_sample
from sketchrank.sources.drawings import RECORD_COLUMNS
from sketchrank.sources.tables import ARRIVAL, read_table


def _drawings(spark: SparkSession, tables_dir: str, arrival: bool = False) -> DataFrame:
    return read_table(spark, tables_dir, "drawings", arrival=arrival)


def clean_drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawing records passing all four cleaning rules, recognized as boolean."""
    return clean_records(_drawings(spark, tables_dir)).select(*RECORD_COLUMNS)


CLEAN_DRAWINGS_SQL = f"""
SELECT key_id, word, countrycode, "timestamp", {RECOGNIZED} AS recognized, drawing
FROM drawings WHERE {CLEAN}
"""


def invalid_drawing_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per failing record and failed rule: ``key_id, word, rule``."""
    return invalid_reasons(_drawings(spark, tables_dir))


INVALID_DRAWING_REASONS_SQL = """
SELECT key_id, word, rule FROM (
  SELECT key_id, word, 'word' AS rule FROM drawings
   WHERE NOT coalesce(regexp_full_match(word, '[ A-Za-z]+'), false)
  UNION ALL SELECT key_id, word, 'countrycode' FROM drawings
   WHERE NOT coalesce(regexp_full_match(countrycode, '[A-Z]{2}'), false)
  UNION ALL SELECT key_id, word, 'key_id' FROM drawings
   WHERE NOT coalesce(regexp_full_match(key_id, '[0-9]{16}'), false)
  UNION ALL SELECT key_id, word, 'recognized' FROM drawings
   WHERE NOT coalesce(lower(recognized) IN ('true', 'false'), false)
)
"""


def validation_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each rule, clean rows and all rows: ``rule, n`` (always six rows)."""
    return failure_counts(_drawings(spark, tables_dir))


VALIDATION_FAILURE_COUNTS_SQL = f"""
WITH d AS (SELECT
  NOT coalesce(regexp_full_match(word, '[ A-Za-z]+'), false) AS fw,
  NOT coalesce(regexp_full_match(countrycode, '[A-Z]{{2}}'), false) AS fc,
  NOT coalesce(regexp_full_match(key_id, '[0-9]{{16}}'), false) AS fk,
  NOT coalesce(lower(recognized) IN ('true', 'false'), false) AS fr,
  {CLEAN} AS ok FROM drawings)
SELECT 'word' AS rule, CAST(coalesce(count_if(fw), 0) AS BIGINT) AS n FROM d
UNION ALL SELECT 'countrycode', CAST(coalesce(count_if(fc), 0) AS BIGINT) FROM d
UNION ALL SELECT 'key_id', CAST(coalesce(count_if(fk), 0) AS BIGINT) FROM d
UNION ALL SELECT 'recognized', CAST(coalesce(count_if(fr), 0) AS BIGINT) FROM d
UNION ALL SELECT 'clean', CAST(coalesce(count_if(ok), 0) AS BIGINT) FROM d
UNION ALL SELECT 'total', CAST(count(*) AS BIGINT) FROM d
"""


def invalid_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invalid country code value (null included) with its row count."""
    return invalid_codes(_drawings(spark, tables_dir))


INVALID_COUNTRY_CODES_SQL = """
SELECT countrycode, count(*) AS n FROM drawings
WHERE NOT coalesce(regexp_full_match(countrycode, '[A-Z]{2}'), false)
GROUP BY countrycode
"""


def drawing_start_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: first point of the first stroke and its distance from the origin."""
    return with_origin_distance(_drawings(spark, tables_dir)).select("key_id", "x0", "y0", "origin_distance")


DRAWING_START_POINTS_SQL = f"""
SELECT key_id, {X0} AS x0, {Y0} AS y0, {DISTANCE} AS origin_distance FROM drawings
"""


def drawing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: calendar date of the timestamp text and its upper-case weekday name."""
    d = _drawings(spark, tables_dir).select("key_id", drawing_date("timestamp").alias("drawing_date"))
    return d.withColumn("day_name", day_name("drawing_date"))


DRAWING_DATES_SQL = f"""
SELECT key_id, d AS drawing_date, upper(dayname(d)) AS day_name
FROM (SELECT key_id, {DRAWING_DATE} AS d FROM drawings)
"""


def weekend_drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records drawn on a Saturday or Sunday, with their date; no cleaning."""
    d = _drawings(spark, tables_dir).withColumn("drawing_date", drawing_date("timestamp"))
    return d.where(is_weekend("drawing_date")).select(
        "key_id", "word", "countrycode", "timestamp", "drawing_date"
    )


WEEKEND_DRAWINGS_SQL = f"""
SELECT key_id, word, countrycode, "timestamp", d AS drawing_date
FROM (SELECT *, {DRAWING_DATE} AS d FROM drawings) WHERE isodow(d) IN (6, 7)
"""


def drawing_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record with a drawing: strokes, points and the bounding box of all points."""
    d = _drawings(spark, tables_dir).where(F.col("drawing").isNotNull())
    b = bbox("drawing")
    return d.select(
        "key_id",
        n_strokes("drawing").alias("n_strokes"),
        n_points("drawing").alias("n_points"),
        *[b[k].alias(k) for k in ("min_x", "max_x", "min_y", "max_y")],
    )


DRAWING_GEOMETRY_SQL = """
SELECT key_id, CAST(len(drawing) AS INTEGER) AS n_strokes,
  CAST(coalesce(list_sum([coalesce(len(s[1]), 0) for s in drawing]), 0) AS BIGINT) AS n_points,
  list_min(flatten([coalesce(s[1], []) for s in drawing])) AS min_x,
  list_max(flatten([coalesce(s[1], []) for s in drawing])) AS max_x,
  list_min(flatten([coalesce(s[2], []) for s in drawing])) AS min_y,
  list_max(flatten([coalesce(s[2], []) for s in drawing])) AS max_y
FROM drawings WHERE drawing IS NOT NULL
"""


def points_per_stroke_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: strokes over clean drawings and mean points (x values) per stroke."""
    d = clean_records(_drawings(spark, tables_dir)).where(F.col("drawing").isNotNull())
    agg = d.groupBy("word").agg(
        F.sum(F.size("drawing")).cast("bigint").alias("strokes"),
        F.sum(n_points("drawing")).alias("points"),
    )
    return agg.where(F.col("strokes") > 0).select(
        "word", "strokes", (F.col("points") / F.col("strokes")).alias("avg_points")
    )


POINTS_PER_STROKE_BY_WORD_SQL = f"""
SELECT word, CAST(sum(len(drawing)) AS BIGINT) AS strokes,
  sum(coalesce(list_sum([coalesce(len(s[1]), 0) for s in drawing]), 0)) / sum(len(drawing)) AS avg_points
FROM drawings WHERE {CLEAN} AND drawing IS NOT NULL
GROUP BY word HAVING sum(len(drawing)) > 0
"""


def start_distance_histogram(spark: SparkSession, tables_dir: str, word: str = "kite") -> DataFrame:
    """A word's clean first-point distances in 10-unit buckets: ``bucket, n``."""
    d = with_origin_distance(filter_word(clean_records(_drawings(spark, tables_dir)), word))
    d = d.where(F.col("origin_distance").isNotNull())
    b = (F.floor(F.col("origin_distance") / 10.0) * 10).cast("int").alias("bucket")
    return d.groupBy(b).agg(F.count(F.lit(1)).alias("n"))


START_DISTANCE_HISTOGRAM_SQL = f"""
SELECT CAST(floor(dist / 10.0) * 10 AS INTEGER) AS bucket, count(*) AS n
FROM (SELECT {DISTANCE} AS dist FROM drawings WHERE {CLEAN} AND word = 'kite')
WHERE dist IS NOT NULL GROUP BY 1
"""


def duplicate_drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that arrived more than once, identical in all six columns, with copies."""
    shown = ["key_id", "word", "countrycode", "timestamp", "recognized"]
    return duplicate_rows(_drawings(spark, tables_dir), shown, ["drawing"])


DUPLICATE_DRAWINGS_SQL = """
SELECT key_id, word, countrycode, "timestamp", recognized, count(*) AS copies
FROM drawings GROUP BY key_id, word, countrycode, "timestamp", recognized, drawing
HAVING count(*) >= 2
"""


def dedup_drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per key: the last to arrive, all six columns as given."""
    d = _drawings(spark, tables_dir, arrival=True)
    return latest_per_key(d, "key_id", ARRIVAL, RECORD_COLUMNS[1:]).select(*RECORD_COLUMNS)


def conflicting_drawing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that arrived with at least two different contents: ``key_id, rows, versions``."""
    return conflicting_keys(_drawings(spark, tables_dir), "key_id", RECORD_COLUMNS[1:])


CONFLICTING_DRAWING_KEYS_SQL = """
SELECT key_id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS versions FROM (
  SELECT key_id, count(*) AS c FROM drawings
  GROUP BY key_id, word, countrycode, "timestamp", recognized, drawing)
GROUP BY key_id HAVING count(*) >= 2
"""


# Rows per arrival chunk for the running maximum of event times.
LATE_CHUNK_ROWS = 1 << 20


def late_drawings(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Records whose event time is more than an hour behind the newest one seen before them.

    The running maximum over arrival order is computed in two levels so no task sees
    more than one chunk: the maximum of every earlier chunk (a small table with one
    row per chunk), and the running maximum inside the row's own chunk.
    """
    d = _drawings(spark, tables_dir, arrival=True).select(
        "key_id", event_time("timestamp").alias("event_time"),
        F.col(f"{ARRIVAL}.file").alias("_f"), F.col(f"{ARRIVAL}.row").alias("_r"),
    ).withColumn("_c", F.floor(F.col("_r") / LATE_CHUNK_ROWS))
    chunk_max = d.groupBy("_f", "_c").agg(F.max("event_time").alias("_cm"))
    before = chunk_max.select(
        "_f", "_c",
        F.max("_cm").over(
            Window.orderBy("_f", "_c").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_prev"),
    )
    in_chunk = Window.partitionBy("_f", "_c").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_run", F.max("event_time").over(in_chunk)).join(before, ["_f", "_c"])
    seen = F.greatest(F.col("_run"), F.col("_prev"))
    late = d.where(F.col("event_time").isNotNull()).select(
        "key_id", "event_time", seen.alias("max_seen")
    ).withColumn(
        "late_seconds",
        (F.unix_micros(F.col("max_seen")) - F.unix_micros(F.col("event_time"))).cast("double") / 1e6,
    )
    return late.where(F.col("late_seconds") > F.lit(float(max_lag_seconds)))


def sample_drawings_by_word(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 1) -> DataFrame:
    """A reproducible Bernoulli sample of clean records (one percent by default).

    Every clean row is kept independently with the same probability, so each word is
    sampled in proportion; the decision is a hash of the seed and the row's key,
    time and place in its file, independent of partitioning and of where the table lies.
    """
    d = _drawings(spark, tables_dir, arrival=True).where(is_clean())
    s = bernoulli_sample(d, fraction, seed, ["key_id", "timestamp", f"{ARRIVAL}.row"])
    return s.select(*RECORD_COLUMNS)


def stroke_length_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word of clean drawings: strokes and mean drawn length per stroke.

    A stroke's length is the sum of the distances between its consecutive points.
    """
    d = clean_records(_drawings(spark, tables_dir)).where(F.col("drawing").isNotNull())
    per_row = d.select(
        "word",
        F.size("drawing").alias("k"),
        F.aggregate(stroke_lengths("drawing"), F.lit(0.0), lambda acc, v: acc + v).alias("len"),
    )
    agg = per_row.groupBy("word").agg(F.sum("k").cast("bigint").alias("strokes"), F.sum("len").alias("total"))
    return agg.where(F.col("strokes") > 0).select(
        "word", "strokes", (F.col("total") / F.col("strokes")).alias("avg_length")
    )


STROKE_LENGTH_BY_WORD_SQL = f"""
WITH s AS (
  SELECT word, unnest(drawing) AS st FROM drawings WHERE {CLEAN} AND drawing IS NOT NULL
), l AS (
  SELECT word, coalesce(list_sum([
    sqrt(CAST((coalesce(st[1], [])[i + 1] - coalesce(st[1], [])[i]) AS DOUBLE) ** 2
       + CAST((coalesce(st[2], [])[i + 1] - coalesce(st[2], [])[i]) AS DOUBLE) ** 2)
    FOR i IN range(1, least(len(coalesce(st[1], [])), len(coalesce(st[2], []))))]), 0.0) AS len
  FROM s
)
SELECT word, count(*) AS strokes, sum(len) / count(*) AS avg_length FROM l GROUP BY word
"""


def similar_drawings(spark: SparkSession, tables_dir: str, least: float = 0.8) -> DataFrame:
    """Pairs of drawings, each key's newest clean one, that ink nearly the same cells of the canvas."""
    clean = _drawings(spark, tables_dir, arrival=True).where(is_clean())
    return copies.similar_drawings(latest_per_key(clean, "key_id", ARRIVAL, ["word", "drawing"]), least)


def word_ink_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average image of each word: the share of its clean drawings with ink in each 8 by 8 cell."""
    return word_ink(clean_records(_drawings(spark, tables_dir)))


WORD_INK_MAP_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS id, word, drawing FROM drawings WHERE {CLEAN}),
s AS (SELECT id, word, unnest(drawing) AS st FROM d),
i AS (SELECT *, unnest(range(1, 1 + least(len(st[1]), len(st[2])))) AS i FROM s),
p AS (SELECT id, word, st[1][i] AS x, st[2][i] AS y, i < least(len(st[1]), len(st[2])) AS joined,
             CASE WHEN joined THEN st[1][i + 1] - st[1][i] ELSE 0 END AS dx,
             CASE WHEN joined THEN st[2][i + 1] - st[2][i] ELSE 0 END AS dy FROM i),
k AS (SELECT *, greatest(abs(dx), abs(dy), 1) AS n, unnest(range(greatest(abs(dx), abs(dy), 1))) AS k FROM p),
c AS (SELECT DISTINCT id, word, CAST(floor(floor(x + k * dx / n + 0.5) / 8) AS INTEGER) AS cell_x,
             CAST(floor(floor(y + k * dy / n + 0.5) / 8) AS INTEGER) AS cell_y FROM k),
w AS (SELECT word, count(DISTINCT id) AS drawn FROM p GROUP BY word)
SELECT word, cell_x, cell_y, count(*) AS inked, count(*) / any_value(drawn) AS share
FROM c JOIN w USING (word) GROUP BY word, cell_x, cell_y
"""


def mistaken_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words each word's unrecognized drawings look most like, judged by the average images of recognized ones."""
    closest = closest_words(clean_records(_drawings(spark, tables_dir)), scratch_path(spark, "word-images"))
    return closest.groupBy("word", "looks_like").agg(F.count("*").alias("drawings"), F.avg("fit").alias("mean_fit"))


MISTAKEN_WORDS_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS id, word, {RECOGNIZED} AS known, drawing FROM drawings WHERE {CLEAN}),
s AS (SELECT id, word, known, unnest(drawing) AS st FROM d),
i AS (SELECT *, unnest(range(1, 1 + least(len(st[1]), len(st[2])))) AS i FROM s),
p AS (SELECT id, word, known, st[1][i] AS x, st[2][i] AS y, i < least(len(st[1]), len(st[2])) AS joined,
             CASE WHEN joined THEN st[1][i + 1] - st[1][i] ELSE 0 END AS dx,
             CASE WHEN joined THEN st[2][i + 1] - st[2][i] ELSE 0 END AS dy FROM i),
k AS (SELECT *, greatest(abs(dx), abs(dy), 1) AS n, unnest(range(greatest(abs(dx), abs(dy), 1))) AS k FROM p),
c AS MATERIALIZED (SELECT DISTINCT id, word, known, floor(floor(x + k * dx / n + 0.5) / 8) AS cell_x,
             floor(floor(y + k * dy / n + 0.5) / 8) AS cell_y FROM k),
drawn AS (SELECT word, count(DISTINCT id) AS drawn FROM c WHERE known GROUP BY word),
image AS (SELECT word, cell_x, cell_y, count(*) / any_value(drawn) AS share
          FROM c JOIN drawn USING (word) WHERE known GROUP BY word, cell_x, cell_y),
size AS (SELECT word, sum(share * share) AS squares FROM image GROUP BY word),
open AS (SELECT id, any_value(word) AS word, count(*) AS n FROM c WHERE NOT known GROUP BY id),
total AS (SELECT id, image.word, sum(share) AS total FROM c JOIN image USING (cell_x, cell_y) WHERE NOT known GROUP BY id, image.word),
fit AS (SELECT id, total.word AS looks_like, round(total / sqrt(n * squares), 9) AS fit
        FROM total JOIN open USING (id) JOIN size ON size.word = total.word),
best AS (SELECT * FROM fit WHERE fit > 0 QUALIFY row_number() OVER (PARTITION BY id ORDER BY fit DESC, looks_like) = 1)
SELECT word, looks_like, count(*) AS drawings, avg(coalesce(fit, 0)) AS mean_fit
FROM open LEFT JOIN best USING (id) GROUP BY word, looks_like
"""
