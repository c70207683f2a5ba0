"""Running a Python function over the texts of a corpus in bounded slices.

Documents are any DataFrame with a whole-number id column and a text column; other columns
are at most carried along as one, so their names cannot clash with those a job adds. A null text counts as
an empty one. Texts reach Python as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text that a Python worker handles at once (a longer document is handled alone).
SLICE_BYTES = 4 << 20


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """The columns ``doc_id`` (bigint) and ``text`` (binary, never null) of ``docs``.

    ``carry`` adds ``row``, a struct of all other columns of ``docs``, which results then have
    too: a filter needs no join to get back to its input rows (see ``rows_of``).
    """
    others = [docs[name] for name in docs.columns if name != text_col]
    return docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"")).alias("text"),
        *([F.struct(docs[text_col].isNull().alias("no_text"), F.struct(*others).alias("others")).alias("row")] if carry else []),
    )


def rows_of(docs: DataFrame, text: Column | None = None, text_col: str = "text", **changed: Column) -> list[Column]:
    """The columns of ``docs``, read from results that carry its rows.

    ``text`` replaces the text (as bytes); null texts stay null. ``changed`` replaces other columns.
    """
    text = F.col("text") if text is None else text
    values = {text_col: F.when(~F.col("row.no_text"), text.cast("string")).cast(docs.schema[text_col].dataType), **changed}
    return [(values[name] if name in values else F.col("row.others").getField(name)).alias(name) for name in docs.columns]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the values of a binary column stay within ``limit`` bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


def map_texts(docs: DataFrame, start: Callable[[], Callable[[list[bytes]], dict]],
              columns: str, choose: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None) -> DataFrame:
    """``doc_id`` (with ``text`` and ``row``, if carried) and computed ``columns`` (a DDL string) for each document.

    ``start`` runs once in every task and returns the function that turns a list of texts
    into one list of values per column. ``choose`` keeps only some documents of a batch, in
    the same Python worker, so the others are neither sent back nor worked on.
    """
    kept = ["doc_id", *(["text", "row"] if "row" in docs.columns else [])]
    new = StructType.fromDDL(columns)
    schema = StructType([*docs.select(*kept).schema, *new])
    arrow, types = to_arrow_schema(schema), to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for part in slices(map(choose, batches) if choose else batches):
            values = compute(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, kept), *(pa.array(values[f.name], f.type) for f in types)], names=arrow.names)

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, schema)


def hash_words(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and each text's number of words.

    Words are runs of bytes other than ASCII white space; ``lower`` folds A-Z.
    """
    digest = xxhash.xxh3_64_intdigest
    found = []
    for text in texts:
        words = (text.lower() if lower else text).split()
        found.append(np.fromiter(map(digest, words), np.uint64, len(words)))
    counts = np.array([len(x) for x in found], np.int64)
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), counts


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on (the last ``size - 1`` have none)."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(3) + words[k:k + n])
    return out
