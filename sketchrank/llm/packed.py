"""Arrays of hashes that Spark deals to buckets, merges there, and keeps as sorted files.

A task packs what it found in many texts into one row per bucket, so that counting billions
of hashes shuffles few rows. Buckets are consecutive ranges of hashes; their merged arrays
are stored in shared files, which workers map into memory and search.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.llm import files


def bucket_of(word: np.ndarray, n: int) -> np.ndarray:
    """The bucket, of ``n``, that holds a word: buckets are consecutive ranges of hashes."""
    return ((word >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return (keys[first], *(np.add.reduceat(x[order], first) if len(keys) else x for x in values))


def bucket_rows(bucket: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its part of each array (sorted by bucket) as bytes."""
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(cuts[1:], len(bucket))
    part = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(bucket[cuts], pa.int64()), *map(part, arrays.values())],
                                      names=["bucket", *arrays])


def joined_array(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def store_array(folder: str, name: str, array: np.ndarray) -> str:
    path, out = files.create(folder, f".{name}")
    out.write(array.tobytes())
    out.close()
    return path


def map_array(path: str | None, kind: str) -> np.ndarray:
    """The array in a file, mapped into memory where the storage is mounted, else read."""
    local = path and files.local_path(path)
    try:
        return np.memmap(local, kind, "r") if local else np.frombuffer(files.open_file(path).read(), kind) if path else np.zeros(0, kind)
    except ValueError:  # an empty file can't be mapped
        return np.zeros(0, kind)


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted hash: its place among the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def id_filter(ids: DataFrame, folder: str) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function for tasks that keeps the rows of a batch whose ``doc_id`` is among ``ids`` (one column of that name, no nulls).

    The ids are stored as sorted files in ``folder`` and looked up there, so that wide rows,
    such as whole texts, are never shuffled, however many ids there are.
    """
    spark = ids.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"][:1], "ids": [store_array(folder, "ids", np.unique(table["doc_id"].to_numpy()))]})

    (ids.select("doc_id", F.pmod("doc_id", F.lit(n)).cast("bigint").alias("bucket")).groupBy("bucket")
     .applyInArrow(store, "bucket BIGINT, ids STRING").write.parquet(f"{folder}/ids"))
    paths = {row["bucket"]: row["ids"] for row in spark.read.parquet(f"{folder}/ids").collect()}  # a row per bucket
    known: dict[int, np.ndarray] = {}  # filled in each task, by the buckets it meets

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        valid = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        doc, chosen = batch.column("doc_id").fill_null(0).to_numpy(), np.zeros(batch.num_rows, bool)
        for bucket in np.unique(doc % n).tolist():
            if bucket not in known:
                known[bucket] = map_array(paths.get(bucket), "<i8")
            own = np.flatnonzero(doc % n == bucket)
            chosen[own] = look_up(known[bucket], doc[own])[1]
        return batch.filter(pa.array(chosen & valid))

    return choose


def rows_with_ids(rows: DataFrame, ids: DataFrame, folder: str) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is among ``ids``, found by an ``id_filter`` kept in ``folder``."""
    choose = id_filter(ids, folder)
    return rows.mapInArrow(lambda batches: map(choose, batches), rows.schema)
