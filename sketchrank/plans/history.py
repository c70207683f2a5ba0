"""Every version of each drawing, kept as numbered batches of raw lines arrive.

A record is the last clean line of its key in a batch. It opens a new version if it differs
from what the key held before. Stored versions are never changed: each run appends those that
its batches opened, and the batch that ends a version is read off the key's next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchrank.functions.validation import recognized_from_text
from sketchrank.operators.ordering import latest_per_key
from sketchrank.plans.batches import _committed
from sketchrank.sources.drawings import RECORD_COLUMNS, is_blank, is_clean_raw, is_object, raw_record

CONTENTS = RECORD_COLUMNS[1:]
VERSION = ("key_id STRING, batch INT, contents STRUCT<word: STRING, countrycode: STRING, timestamp: STRING, "
           "recognized: BOOLEAN, drawing: ARRAY<ARRAY<ARRAY<INT>>>>")


def classify_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with a ``kind`` (blank, quarantined, unclean or clean) and the ``record`` in each clean line."""
    line = F.col("line")
    parsed = lines.withColumn("raw", F.when(is_object(line), raw_record(line)))
    kind = (F.when(is_blank(line), "blank").when(F.col("raw").isNull(), "quarantined")
            .when(is_clean_raw("raw"), "clean").otherwise("unclean"))
    values = [(recognized_from_text("raw.recognized") if c == "recognized" else F.col(f"raw.{c}")).alias(c)
              for c in RECORD_COLUMNS]
    return (parsed.withColumn("kind", kind).withColumn("record", F.when(F.col("kind") == "clean", F.struct(*values)))
            .drop("raw"))


def batch_records(classified: DataFrame) -> DataFrame:
    """``key_id, batch, contents``: the clean line with the highest number of each key and batch."""
    return (classified.where("kind = 'clean'").groupBy(F.col("record.key_id").alias("key_id"), "batch")
            .agg(F.max_by("record", F.struct("line_no", "line")).alias("r"))
            .select("key_id", "batch", F.struct(*(F.col(f"r.{c}").alias(c) for c in CONTENTS)).alias("contents")))


def contents_before() -> Column:
    """What a key held before a batch (null if nothing); a key has at most one row per batch."""
    return F.lag("contents").over(Window.partitionBy("key_id").orderBy("batch"))


def load_report(lines: DataFrame) -> DataFrame:
    """Per batch: its lines by kind, the keys it added, changed or left alone, and the keys held after it."""
    classified = classify_lines(lines)
    kinds, changes = ["blank", "quarantined", "unclean", "clean"], ["inserted", "updated", "unchanged"]
    per_line = classified.groupBy("batch").agg(
        F.count("*").alias("lines"), *(F.count_if(F.col("kind") == k).alias(k) for k in kinds))
    records = batch_records(classified).withColumn("before", contents_before())
    change = (F.when(F.col("before").isNull(), "inserted")
              .when(F.col("before").eqNullSafe(F.col("contents")), "unchanged").otherwise("updated"))
    per_key = (records.select(F.col("batch").alias("of"), change.alias("change")).groupBy("of")
               .agg(*(F.count_if(F.col("change") == c).alias(c) for c in changes)))
    report = per_line.join(per_key, F.col("batch") == F.col("of"), "left").fillna(0, changes)
    # One row per batch is left, so a single running sum will do.
    held = F.sum("inserted").over(Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0))
    return report.select("batch", "lines", *kinds, *changes, held.alias("current_keys"))


class DrawingHistory:
    """The versions stored under ``path``: ``versions/upto=<n>/`` holds those that one run opened."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _runs(self) -> list[int]:
        return sorted(_committed(self.spark, f"{self.path}/versions", "upto"))

    def _versions(self) -> DataFrame:
        """``key_id, batch, contents`` of every stored version."""
        paths = [f"{self.path}/versions/upto={n}" for n in self._runs()]
        return self.spark.read.schema(VERSION).parquet(*paths) if paths else self.spark.createDataFrame([], VERSION)

    def apply(self, lines: DataFrame) -> None:
        """Apply the batches in ``lines`` (line, batch, line_no) that come after all applied ones.

        Lines without a clean record are quarantined with their batch and number. A run counts
        once its versions are written as a whole; one that failed is done again and replaced.
        """
        runs, stored = self._runs(), self._versions()
        pending = lines.where(F.col("batch") > runs[-1]) if runs else lines
        newest = pending.agg(F.max("batch")).first()[0]
        if newest is None:
            return
        classified = classify_lines(pending)
        (classified.where("kind IN ('quarantined', 'unclean')").select("batch", "line_no", "line", "kind")
         .write.mode("overwrite").parquet(f"{self.path}/quarantine/upto={newest}"))
        records = batch_records(classified).withColumn("stored", F.lit(False))
        touched = stored.join(records.select("key_id").distinct(), "key_id", "left_semi")
        held = latest_per_key(touched, "key_id", "batch", ["batch", "contents"])
        records = records.unionByName(held.withColumn("stored", F.lit(True)))
        opened = records.withColumn("before", contents_before()).where(
            ~F.col("stored") & ~F.col("contents").eqNullSafe(F.col("before")))
        (opened.select("key_id", "batch", "contents").write.mode("overwrite")
         .parquet(f"{self.path}/versions/upto={newest}"))

    def read(self) -> DataFrame:
        """``key_id, valid_from, valid_to`` and the contents of every version; ``valid_to`` is null for current ones."""
        ends = F.lead("batch").over(Window.partitionBy("key_id").orderBy("batch"))
        return self._versions().select("key_id", F.col("batch").alias("valid_from"), ends.alias("valid_to"), "contents.*")
