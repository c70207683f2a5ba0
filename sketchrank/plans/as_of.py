"""Each request answered with the version that was current on its day.

Versions and requests of a key are first reduced to one per day, so even a key that holds a
third of all rows has no more rows left than there are days. Sorted together by day, each
request then takes the last version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_as_of(requests: DataFrame, versions: DataFrame, key: str, order: str) -> DataFrame:
    """``requests`` (with ``key`` and ``day``) and the ``version`` of each, null if there is none.

    ``versions`` has ``key``, ``day``, ``order`` and ``version``. The one with the highest
    ``order`` among those up to the request's day applies; a later day must mean a higher order.
    """
    per_day = versions.groupBy(key, "day").agg(F.max_by("version", order).alias("version"))
    asked = requests.where(F.col("day").isNotNull()).select(key, "day").distinct()
    merged = per_day.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy("day", "asks").rowsBetween(Window.unboundedPreceding, 0)
    answers = merged.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("asks").drop("asks")
    return requests.join(answers, [key, "day"], "left")
