"""An idempotent keyed sink for micro-batch results.

Each micro-batch's rows are written to the partition ``batch_id=<n>`` of a Parquet table,
replacing any earlier attempt of the same batch. Reading the sink keeps, for every key,
the row of the newest batch (``max_by``, aggregated partially), which is the current
value of an aggregate emitted in update mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sketchrank.config import child_names


class KeyedUpsertSink:
    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(self.path)

    def read(self, schema: str | StructType | None = None) -> DataFrame:
        """Latest row per key; ``schema`` gives an empty result before any batch was written."""
        if schema is not None and not any(n.startswith("batch_id=") for n in child_names(self.spark, self.path)):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(self.path)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
