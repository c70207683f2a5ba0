"""Reproducible Bernoulli sampling.

Each row is kept independently with probability ``fraction``. The decision is a hash of
the seed and the row's identity (its arrival position), so it does not depend on how the
data is partitioned and the same seed always yields the same sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def keep_with_probability(fraction: float, seed: int, *identity: Column) -> Column:
    """True for about ``fraction`` of distinct identities, fixed by ``seed``."""
    h = F.xxhash64(F.lit(seed), *identity)
    return F.pmod(h, F.lit(_SCALE)) < F.lit(int(fraction * _SCALE))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity: list[str]) -> DataFrame:
    """Rows kept independently with probability ``fraction``."""
    return df.where(keep_with_probability(fraction, seed, *[F.col(c) for c in identity]))
