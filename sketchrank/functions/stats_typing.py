"""Typing of the all-text stroke statistics.

Statistics arrive as header CSV with every column a string. Values are trimmed of
ASCII white space and read leniently: anything that is not a clean boolean or a
finite number becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of true and of false accepted in statistics files (compared lower-cased).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

# A decimal or exponent number: 5, -1, 7.0, .5, 1e1, 2.5E-3.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing ASCII white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")


def stats_flag(c: str | Column = "recognized") -> Column:
    """true/t/yes/y/1 -> true, false/f/no/n/0 -> false (any case), else null."""
    low = F.lower(trimmed(c))
    return F.when(low.isin(TRUE_WORDS), F.lit(True)).when(low.isin(FALSE_WORDS), F.lit(False))


def stats_number(c: str | Column = "Total_Strokes") -> Column:
    """A finite decimal or exponent number as double, else null ('NaN', 'junk', '')."""
    t = trimmed(c)
    num = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(num) & (F.abs(num) < F.lit(float("inf"))), num)
