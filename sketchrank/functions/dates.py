"""Calendar dates and event times derived from the timestamp text.

The date is the first ten characters read strictly as ``yyyy-MM-dd``; the time of day
and the zone are ignored, so the session time zone never shifts the day. Event times
accept only ``yyyy-MM-dd HH:mm:ss[.f{1,6}] UTC`` and are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PREFIX_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
EVENT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? UTC\z"

WEEKDAYS = ("MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drawing_date(c: str | Column = "timestamp") -> Column:
    """The date in the first ten characters, or null when they are not a real date."""
    prefix = F.substring(_col(c), 1, 10)
    return F.when(prefix.rlike(DATE_PREFIX_PATTERN), prefix.try_cast("date"))


def day_name(d: str | Column = "drawing_date") -> Column:
    """Upper-case English weekday name of a date column ('MONDAY' ... 'SUNDAY')."""
    return F.get(F.array(*map(F.lit, WEEKDAYS)), F.weekday(_col(d)))


def is_weekend(d: str | Column = "drawing_date") -> Column:
    """Saturday or Sunday; null when there is no date."""
    return F.dayofweek(_col(d)).isin(1, 7)


def event_time(c: str | Column = "timestamp") -> Column:
    """The UTC instant of a well-formed timestamp text, else null."""
    text = _col(c)
    body = F.regexp_replace(text, " UTC$", "Z")
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(body, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X")),
    )
