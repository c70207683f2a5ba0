"""SQL fragments (DuckDB dialect) for the cleaning rules and derived values.

They mirror ``sketchrank.functions`` and are spliced into the DuckDB statements that restate queries.
"""

# A drawing record is clean: word, country code, key and recognized text all valid.
CLEAN = (
    "coalesce(regexp_full_match(word, '[ A-Za-z]+'), false)"
    " AND coalesce(regexp_full_match(countrycode, '[A-Z]{2}'), false)"
    " AND coalesce(regexp_full_match(key_id, '[0-9]{16}'), false)"
    " AND coalesce(lower(recognized) IN ('true', 'false'), false)"
)

# recognized text as boolean.
RECOGNIZED = "CASE lower(recognized) WHEN 'true' THEN true WHEN 'false' THEN false END"

# Calendar date of the first ten characters of timestamp, strictly yyyy-MM-dd.
DRAWING_DATE = (
    "CASE WHEN regexp_full_match(substr(\"timestamp\", 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " THEN try_strptime(substr(\"timestamp\", 1, 10), '%Y-%m-%d')::DATE END"
)

# Event time: exactly yyyy-MM-dd HH:mm:ss[.f{1,6}] UTC.
EVENT_TIME = (
    "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})? UTC')"
    " THEN TRY_CAST(replace(\"timestamp\", ' UTC', '') AS TIMESTAMP) END"
)

# Start point and its distance from the origin.
X0 = "CASE WHEN drawing[1][2][1] IS NOT NULL THEN drawing[1][1][1] END"
Y0 = "CASE WHEN drawing[1][1][1] IS NOT NULL THEN drawing[1][2][1] END"
DISTANCE = f"sqrt(CAST(({X0}) AS DOUBLE) * CAST(({X0}) AS DOUBLE) + CAST(({Y0}) AS DOUBLE) * CAST(({Y0}) AS DOUBLE))"

# Statistics typing after trimming ASCII white space.
_TRIM_FLAG = "lower(trim(recognized, ' \t\n\r\f' || chr(11)))"
STATS_FLAG = (
    f"CASE WHEN {_TRIM_FLAG} IN ('true','t','yes','y','1') THEN true"
    f" WHEN {_TRIM_FLAG} IN ('false','f','no','n','0') THEN false END"
)
_TRIM_NUM = "trim(Total_Strokes, ' \t\n\r\f' || chr(11))"
STATS_NUMBER = (
    f"CASE WHEN regexp_full_match({_TRIM_NUM}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    f" AND isfinite(TRY_CAST({_TRIM_NUM} AS DOUBLE)) THEN TRY_CAST({_TRIM_NUM} AS DOUBLE) END"
)

# Five-decimal rounding.
def q5(expr: str) -> str:
    return f"floor(({expr}) * 100000.0 + 0.500001) / 100000.0"


TYPED_STATS = (
    f"SELECT word, {STATS_FLAG} AS recognized, key_id, {STATS_NUMBER} AS Total_Strokes FROM drawing_stats"
)

# Edges: lines with exactly two white-space separated tokens.
EDGES = (
    "SELECT t[1] AS src, t[2] AS dst FROM ("
    " SELECT regexp_extract_all(line, '[^ \\t\\n\\r\\f\\v]+') AS t FROM link_lines"
    ") WHERE len(t) = 2"
)
