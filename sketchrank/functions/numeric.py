"""Five-decimal rounding shared by rank and mean computations.

Ranks are rounded to five decimals at every PageRank step and means are reported with
five decimals. Decimal ties are frequent, and engines break them differently, so the
rounding point is moved just off the tie: ``q5(x) = floor(x * 1e5 + 0.500001) / 1e5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def q5(c: str | Column) -> Column:
    """Round half up to five decimals, ties resolved the same way by every engine."""
    return F.floor(_col(c) * F.lit(100000.0) + F.lit(0.500001)) / F.lit(100000.0)


def fixed5(c: str | Column) -> Column:
    """q5 of the value as text with exactly five decimals; null reads as 0."""
    return F.format_string("%.5f", q5(F.coalesce(_col(c).cast("double"), F.lit(0.0))))
