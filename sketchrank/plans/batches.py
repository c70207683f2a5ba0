"""Batch ingestion of raw NDJSON lines and upserts into the drawing table.

The drawing table is kept merge-on-read: a base table plus the clean records of each applied
batch (``batch_id=<n>``), each row carrying its order. The current table is the latest record
per key, computed with ``max_by`` (partial aggregation, so a hot key stays cheap). Applying a
batch writes only that batch's rows, so its cost does not grow with the table, and re-applying
the same batch id overwrites the same folder, so a restart never applies a batch twice. A batch
counts once Spark's ``_SUCCESS`` marker is in its folder, also where a rename is a copy.

Keys are dealt to buckets, and the table is stored by bucket. A manifest names the folder that
holds each bucket and the batch up to which it does. Compaction rewrites only buckets that
later batches changed and then commits a new manifest; all other buckets stay where they are.
Country counts are stored with the batch up to which they hold. Bringing them up to date reads
only the buckets that later batches touch.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.config import child_names
from sketchrank.functions.validation import is_clean, recognized_from_text
from sketchrank.operators.ordering import latest_per_key
from sketchrank.sources.drawings import RECORD_COLUMNS, parse_drawing_lines, quarantined_lines

# Order of a record: (from_batch, batch number, position inside its source).
ORDER = "record_order"

# Stands for the last batch in the base, which holds none.
BEFORE_BATCHES = -1


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines: ``(records with a clean flag, quarantined raw lines)``."""
    return parse_drawing_lines(lines), quarantined_lines(lines)


def clean_table_records(drawings: DataFrame, order: F.Column) -> DataFrame:
    """Clean rows of the drawing table as typed records with their order."""
    return drawings.where(is_clean()).select(
        *[recognized_from_text("recognized").alias(c) if c == "recognized" else F.col(c) for c in RECORD_COLUMNS],
        F.lit(False).alias("from_batch"),
        F.struct(F.lit(0).alias("b"), F.lit(0).cast("bigint").alias("batch"), order.alias("pos")).alias(ORDER),
    )


def clean_batch_records(parsed: DataFrame, batch: int, order: F.Column) -> DataFrame:
    """Clean parsed batch records with their order (after every table row)."""
    return parsed.where(F.col("clean")).select(
        *RECORD_COLUMNS,
        F.lit(True).alias("from_batch"),
        F.struct(F.lit(1).alias("b"), F.lit(batch).cast("bigint").alias("batch"), order.alias("pos")).alias(ORDER),
    )


def current_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the record with the largest order (batches win over the table).

    With ``columns``, only these are read next to the key.
    """
    columns = columns or RECORD_COLUMNS[1:] + ["from_batch"]
    return latest_per_key(records, "key_id", ORDER, columns).select("key_id", *columns)


def country_counts(current: DataFrame) -> DataFrame:
    """``countrycode, drawings, recognized`` over current records."""
    return current.groupBy("countrycode").agg(
        F.count(F.lit(1)).alias("drawings"), F.count_if(F.col("recognized")).alias("recognized")
    )


def update_country_counts(counts: DataFrame, replaced: DataFrame, added: DataFrame) -> DataFrame:
    """Stored counts minus the replaced records plus the records that replace them."""
    delta = replaced.select("countrycode", F.lit(-1).alias("d"), F.col("recognized")).unionByName(
        added.select("countrycode", F.lit(1).alias("d"), F.col("recognized"))
    )
    change = delta.groupBy("countrycode").agg(
        F.sum("d").alias("dd"), F.sum(F.when(F.col("recognized"), F.col("d")).otherwise(0)).alias("dr")
    )
    merged = counts.join(change, "countrycode", "full").select(
        "countrycode",
        (F.coalesce("drawings", F.lit(0)) + F.coalesce("dd", F.lit(0))).cast("bigint").alias("drawings"),
        (F.coalesce("recognized", F.lit(0)) + F.coalesce("dr", F.lit(0))).cast("bigint").alias("recognized"),
    )
    return merged.where(F.col("drawings") > 0)


class DrawingStore:
    """A merge-on-read drawing table at ``path``.

    ``base/bucket=<k>/`` holds the records it was created with, ``batches/batch_id=<n>/`` those
    of each batch and ``compacted/upto=<n>/bucket=<k>/`` buckets rewritten since. The newest
    committed ``manifests/upto=<n>/`` says where each bucket is.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def base_path(self) -> str:
        return f"{self.path}/base"

    @property
    def batches_path(self) -> str:
        return f"{self.path}/batches"

    def create(self, drawings: DataFrame, order: F.Column, buckets: int | None = None) -> None:
        """Store the clean records of the table as the base (refuses an existing store).

        The number of ``buckets`` is fixed from then on: the number of shuffle partitions unless given.
        """
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        records = clean_table_records(drawings, order).withColumn("bucket", _bucket(buckets))
        _write_buckets(records, self.base_path, "errorifexists")
        records.limit(0).write.parquet(f"{self.path}/columns")  # an empty table that keeps their types
        self._commit({k: ("base", BEFORE_BATCHES) for k in range(buckets)}, BEFORE_BATCHES)

    def _commit(self, places: dict[int, tuple[str, int]], upto: int) -> None:
        rows = [(bucket, folder, last) for bucket, (folder, last) in places.items()]
        self.spark.createDataFrame(rows, "bucket INT, folder STRING, upto BIGINT").coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/manifests/upto={upto}")

    def _places(self, upto: int) -> dict[int, tuple[str, int]]:
        """Per bucket, its folder and the last batch that this holds (one row per bucket)."""
        manifest = self.spark.read.parquet(f"{self.path}/manifests/upto={upto}")
        return {r["bucket"]: (r["folder"], r["upto"]) for r in manifest.collect()}

    def compactions(self) -> list[int]:
        """Batch ids at which a compaction was committed, oldest first."""
        return sorted(_committed(self.spark, f"{self.path}/manifests", "upto") - {BEFORE_BATCHES})

    def records(self, before: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """Every record that can still be current; with ``before``, as they were before that batch.

        With ``buckets``, only records of these buckets are read.
        """
        included = lambda b: before is None or b < before
        places = self._places(max(filter(included, self.compactions()), default=BEFORE_BATCHES))
        if buckets is not None:
            places = {k: places[k] for k in buckets}
        schema = self.spark.read.parquet(f"{self.path}/columns").schema
        stored = []
        for folder in sorted({folder for folder, _ in places.values()}):
            own = [k for k, place in places.items() if place[0] == folder]
            stored.append(self.spark.read.schema(schema).parquet(f"{self.path}/{folder}").where(F.col("bucket").isin(own)))
        later = self._later(places, sorted(filter(included, self.applied_batches())))
        return reduce(DataFrame.unionByName, [*stored, *later], self.spark.createDataFrame([], schema))

    def _later(self, places: dict[int, tuple[str, int]], batches: list[int]) -> list[DataFrame]:
        """The records of ``batches`` that the folders in ``places`` do not hold yet."""
        parts = []
        for low, high in pairwise([*sorted({upto for _, upto in places.values()}), float("inf")]):
            ids, own = [b for b in batches if low < b <= high], [k for k, (_, upto) in places.items() if upto <= low]
            if ids:
                parts.append(self.batch(*ids).where(F.col("bucket").isin(own)))
        return parts

    def batch(self, *batch_ids: int) -> DataFrame:
        """The clean records of applied batches."""
        return self.spark.read.parquet(*[f"{self.batches_path}/batch_id={b}" for b in batch_ids])

    def compact(self, least_share: float = 0.0) -> int | None:
        """Rewrite buckets so that they hold all applied batches; returns the last batch's id.

        Only buckets are rewritten whose batches since make up more than ``least_share`` of their
        records, so small batches need not rewrite large buckets. None if nothing was rewritten.
        """
        applied, done = self.applied_batches(), self.compactions()
        if not applied:
            return None
        upto = max(applied)
        if upto in done:
            return upto
        places = self._places(max(done, default=BEFORE_BATCHES))
        later = reduce(DataFrame.unionByName, self._later(places, sorted(applied)))
        changed = later.groupBy("bucket").agg(F.count("*").alias("changed"))
        if least_share:
            sizes = self.records().groupBy("bucket").agg(F.count("*").alias("n"))
            changed = changed.join(sizes, "bucket").where(F.col("changed") > least_share * F.col("n"))
        stale = [r["bucket"] for r in changed.collect()]  # a row per bucket
        if not stale:
            return None
        folder, keep = f"compacted/upto={upto}", RECORD_COLUMNS[1:] + ["from_batch", ORDER, "bucket"]
        newest = latest_per_key(self.records(buckets=stale), "key_id", ORDER, keep)
        _write_buckets(newest, f"{self.path}/{folder}", "overwrite")
        self._commit(places | {k: (folder, upto) for k in stale}, upto)
        return upto

    def current(self) -> DataFrame:
        return current_records(self.records())

    def applied_batches(self) -> set[int]:
        """Ids of the batches whose write committed."""
        return _committed(self.spark, self.batches_path, "batch_id")

    def count_countries(self) -> DataFrame:
        """``countrycode, drawings, recognized`` of the current table.

        Only the first call counts the whole table. Later ones take the stored counts and,
        for each batch applied since, subtract the records that it replaced and add its own.
        Batches must have been applied in the order of their ids.
        """
        path, columns = f"{self.path}/country_counts", ["countrycode", "recognized"]

        def store(counts: DataFrame, batch_id: int) -> DataFrame:
            _overwrite_batch(counts, path, batch_id)
            return self.spark.read.parquet(f"{path}/batch_id={batch_id}")

        counted = max(_committed(self.spark, path, "batch_id"), default=None)
        if counted is None:
            counted = max(self.applied_batches(), default=-1)
            return store(country_counts(current_records(self.records(), columns)), counted)
        counts = self.spark.read.parquet(f"{path}/batch_id={counted}")
        for batch_id in sorted(b for b in self.applied_batches() if b > counted):
            added = current_records(self.batch(batch_id), columns)
            buckets = [r["bucket"] for r in self.batch(batch_id).select("bucket").distinct().collect()]
            touched = self.records(batch_id, buckets).join(added.select("key_id"), "key_id", "left_semi")
            counts = store(update_country_counts(counts, current_records(touched, columns), added), batch_id)
        return counts

    def apply(self, lines: DataFrame, batch_id: int, order: F.Column, quarantine_path: str | None = None,
              sequence: int | None = None) -> DataFrame:
        """Apply one batch of raw lines; returns the batch's clean records.

        A record replaces those of batches with a smaller ``sequence`` (the batch id unless
        given); among batches of the same sequence, ``order`` decides.

        Lines that are not JSON objects, and records failing a cleaning rule, go to the
        quarantine with their raw text and a reason. The partitions of this batch id are
        overwritten as a whole, so re-running a batch after
        a failure replaces its earlier attempt instead of adding to it.
        """
        staged = lines.withColumn("raw_line", F.col("line")).withColumn("_order", order)
        parsed = parse_drawing_lines(staged).persist()
        try:
            if quarantine_path:
                bad = quarantined_lines(staged).select(
                    F.col("raw_line").alias("line"), F.lit("unparseable").alias("reason")
                ).unionByName(
                    parsed.where(~F.col("clean")).select(
                        F.col("raw_line").alias("line"), F.lit("unclean").alias("reason")
                    )
                )
                _overwrite_batch(bad, quarantine_path, batch_id)
            rows = clean_batch_records(parsed, batch_id if sequence is None else sequence, F.col("_order"))
            buckets = self.spark.read.parquet(f"{self.path}/manifests/upto={BEFORE_BATCHES}").count()
            _overwrite_batch(rows.withColumn("bucket", _bucket(buckets)), self.batches_path, batch_id)
        finally:
            parsed.unpersist()
        return self.batch(batch_id)


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("key_id"), F.lit(buckets)).cast("int")


def _write_buckets(records: DataFrame, path: str, mode: str) -> None:
    """Write records by bucket; large buckets are split, so files follow the data's size."""
    records.hint("rebalance", F.col("bucket")).write.mode(mode).partitionBy("bucket").parquet(path)


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _committed(spark: SparkSession, path: str, name: str) -> set[int]:
    """The numbers ``n`` of the folders ``<name>=<n>`` under ``path`` whose write committed."""
    found = [x for x in child_names(spark, path) if x.startswith(f"{name}=")]
    return {int(x.split("=", 1)[1]) for x in found if "_SUCCESS" in child_names(spark, f"{path}/{x}")}


def write_partitioned_by_date(clean: DataFrame, path: str) -> None:
    """Write records partitioned by ``drawing_date``; a rerun replaces only its partitions.

    Rows are gathered by date first, and large dates split, so files follow the data's size.
    """
    clean.hint("rebalance", F.col("drawing_date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "drawing_date"
    ).parquet(path)


__all__ = [
    "DrawingStore", "clean_batch_records", "clean_table_records", "country_counts",
    "current_records", "ingest_lines", "update_country_counts", "write_partitioned_by_date",
]
