"""Which word's recognized drawings an unrecognized drawing looks most like."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.operators.ink import SLICE, inked_cells, stroke_axes, word_ink

#: Words whose average images are held in memory at once; more words are compared block after block.
BLOCK = 500


def _cell_keys(cells: pd.DataFrame) -> np.ndarray:
    return (cells["cell_x"].to_numpy(np.int64) << 32) + cells["cell_y"].to_numpy(np.int64)


def _compare(images: pd.DataFrame, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace ``looks_like`` and ``fit`` of drawings by those of a better fitting word, if ``images`` have one."""
    words = sorted(images["word"].unique(), key=str.encode)
    cells, place = np.unique(_cell_keys(images), return_inverse=True)
    shares = np.zeros((len(cells), len(words)))
    shares[place, pd.Categorical(images["word"], words).codes] = images["share"]
    squares = (shares ** 2).sum(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                ink = inked_cells(part.column("x"), part.column("y"), size)
                keys, row = _cell_keys(ink), ink["row"].to_numpy()
                place = np.minimum(np.searchsorted(cells, keys), len(cells) - 1)
                shared = cells[place] == keys
                inked = np.zeros((part.num_rows, len(cells)))
                inked[row[shared], place[shared]] = 1
                n = np.bincount(row, minlength=part.num_rows)
                fits = np.round(inked @ shares / np.sqrt(n[:, None] * squares), 9)
                found = zip(fits.max(1).tolist(), (words[k] for k in fits.argmax(1)))
                before = zip(part.column("fit").to_pylist(), part.column("looks_like").to_pylist())
                best = [min(pair, key=lambda x: (-x[0], x[1] is None, (x[1] or "").encode())) for pair in zip(found, before)]
                looks_like = pa.array([word if fit > 0 else None for fit, word in best], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in ("word", "x", "y")), looks_like,
                                                  pa.array([fit for fit, _ in best], pa.float64())], names=part.schema.names)

    return run


def closest_words(drawings: DataFrame, folder: str, size: int = 8) -> DataFrame:
    """``word, looks_like, fit`` for each unrecognized drawing with a point.

    A word's image gives each cell the share of its recognized drawings that ink it. A drawing
    fits an image by the cosine between the two, rounded to nine decimals; of equal fits, the
    first word in binary order counts. ``looks_like`` is null where no image shares a cell. The
    images are stored in ``folder``.
    """
    spark = drawings.sparkSession
    word_ink(drawings.where("recognized"), size).select("word", "cell_x", "cell_y", "share").write.parquet(folder)
    images = spark.read.parquet(folder)
    blocks = -(-images.select(F.count_distinct("word")).first()[0] // BLOCK)
    rows = (stroke_axes(drawings.where(~F.col("recognized")), "word")
            .withColumns({"looks_like": F.lit(None).cast("string"), "fit": F.lit(0.0)}))
    for block in range(blocks):
        part = images.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == block).toPandas()
        if len(part):
            rows = rows.mapInArrow(_compare(part, size), rows.schema)
    return rows.select("word", "looks_like", "fit")
