"""Column expressions used across the library.

Everything here returns a ``pyspark.sql.Column`` built only from Spark's built-in
functions, so it runs inside the JVM and never fails on bad input: a value that
cannot be read becomes null, whatever the session's ANSI setting.
"""

from sketchrank.functions.validation import (
    RULES,
    is_clean,
    recognized_from_text,
    valid_countrycode,
    valid_key_id,
    valid_recognized,
    valid_word,
)
from sketchrank.functions.stats_typing import stats_flag, stats_number
from sketchrank.functions.dates import day_name, drawing_date, event_time, is_weekend
from sketchrank.functions.geometry import (
    bbox,
    n_points,
    n_strokes,
    origin_distance,
    start_x,
    start_y,
)
from sketchrank.functions.numeric import fixed5, q5

__all__ = [
    "RULES", "is_clean", "recognized_from_text", "valid_countrycode", "valid_key_id",
    "valid_recognized", "valid_word", "stats_flag", "stats_number", "day_name",
    "drawing_date", "event_time", "is_weekend", "bbox", "n_points", "n_strokes",
    "origin_distance", "start_x", "start_y", "fixed5", "q5",
]
