"""Hard negatives for training embeddings: unlike rows that score nearly as high as like ones.

Vectors are taken as whole numbers (``floor(scale * x)``), so scores are exact. Each is coded
in a few levels. A level rotates what is left of the vector and keeps one bit per dimension
(the sign), the alignment of the vector with that code, and hands the rest to the next level.

For an anchor, population counts of code bits against bit planes of the anchor's own rotated
vector give an estimate of the inner product. By the inequality of Cauchy and Schwarz, the true
one differs by at most the product of the lengths of both leftovers. Only pairs whose interval
reaches the scores still wanted are scored in whole numbers. The intervals are no guesses:
results equal those of a full comparison.

Anchors are dealt to tasks, and each task reads the coded rows in small pieces from the folder
they are stored in. Memory is bounded by ``ANCHORS_AT_ONCE`` and ``ROWS_AT_ONCE``; the work is
the number of anchors times the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchrank.config import scratch_path
from sketchrank.llm import files

#: One-bit codes per vector. Each leaves about 0.6 of the length that the one before it left.
LEVELS = 4
#: Bits per dimension of an anchor's rotated vector.
PLANES = 6
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 1024, 2048
#: Vectors per file of the coded table.
FILE_ROWS = 1 << 16
#: Longest squared length of a vector: up to here, a score times 100 fits into 64 bits.
LONGEST = 2.0 ** 56

CODED = "vec_id BIGINT, label BIGINT, anchor BOOLEAN, vector BINARY, codes BINARY, alignments BINARY, rest DOUBLE"
RESULT = ("anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, "
          "positive_score BIGINT, negative_score BIGINT")


def rotations(dims: int) -> list[np.ndarray]:
    """A fixed random rotation for each level."""
    random = np.random.default_rng(20)
    return [np.linalg.qr(random.normal(size=(dims, dims)))[0] for _ in range(LEVELS)]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words (row, level, word), alignments (row, level) and the length left over."""
    dims, left = vectors.shape[1], vectors.astype(float)
    codes, alignments = [], []
    for turn in rotations(dims):
        turned = left @ turn
        signs = turned > 0
        code = np.where(signs, 1, -1) / math.sqrt(dims)
        alignment = (turned * code).sum(1)
        codes.append(np.packbits(signs, axis=1, bitorder="little").view("<u8"))
        alignments.append(alignment)
        left = (turned - alignment[:, None] * code) @ turn.T
    return np.stack(codes, 1), np.stack(alignments, 1), np.sqrt((left ** 2).sum(1))


class Anchors:
    """Vectors to compare with coded rows: their rotated forms as bit planes of whole steps."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.dims = vectors, vectors.shape[1]
        self.length = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.levels = []
        for turn in rotations(self.dims):
            turned = vectors @ turn
            low = turned.min(1, keepdims=True)
            step = np.maximum((turned.max(1, keepdims=True) - low) / (2 ** PLANES - 1), 1e-12)
            steps = np.rint((turned - low) / step).astype(np.uint8)
            near = low + steps * step
            planes = [np.packbits(steps >> k & 1, axis=1, bitorder="little").view("<u8") for k in range(PLANES)]
            error = np.sqrt(((turned - near) ** 2).sum(1))
            self.levels.append((low[:, 0], step[:, 0], near.sum(1), planes, error))

    def bounds(self, own: np.ndarray, codes: np.ndarray, alignments: np.ndarray,
               rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest possible score of the anchors ``own`` with each coded row."""
        middle = np.zeros((len(own), len(rest)))
        slack = self.length[own, None] * rest
        for level, (low, step, total, planes, error) in enumerate(self.levels):
            ones = np.bitwise_count(codes[:, level]).sum(1, dtype=np.int64)
            met = np.zeros(middle.shape, np.int32)
            for k, plane in enumerate(planes):
                for word in range(codes.shape[2]):
                    met += np.bitwise_count(plane[own, None, word] & codes[None, :, level, word]).astype(np.int32) << k
            along = 2 * (low[own, None] * ones + step[own, None] * met) - total[own, None]
            middle += along * (alignments[:, level] / math.sqrt(self.dims))
            slack += error[own, None] * alignments[:, level]
        slack = slack * (1 + 1e-6) + 1e-6 * np.abs(middle) + 1  # floating-point errors are far smaller
        return middle - slack, middle + slack


def score_pairs(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of the whole-number vectors ``left[i]`` and ``right[j]``."""
    out, at_once = np.empty(len(i), np.int64), max(1, (4 << 20) // left.shape[1])
    for k in range(0, len(i), at_once):
        out[k:k + at_once] = np.einsum("ij,ij->i", left[i[k:k + at_once]], right[j[k:k + at_once]])
    return out


class Best:
    """The ``k`` rows with the highest score of each group, ties by smaller id."""

    def __init__(self, groups: int, k: int):
        self.k, self.groups = k, groups
        self.group = self.score = self.row = np.zeros(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        group, score, row = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.row, row)))
        order = np.lexsort((row, -score, group))
        group = group[order]
        kept = np.arange(len(group)) - np.searchsorted(group, group) < self.k
        self.group, self.score, self.row = group[kept], score[order][kept], row[order][kept]

    def least(self) -> np.ndarray:
        """The score that a further row of each group must reach."""
        low = np.full(self.groups, -np.inf)
        last = np.searchsorted(self.group, np.arange(self.groups), "right") - 1
        full = np.bincount(self.group, minlength=self.groups) == self.k
        low[full] = self.score[last[full]]
        return low


class Piece:
    """Coded rows as arrays."""

    def __init__(self, batch: pa.RecordBatch):
        flat = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(batch.num_rows, -1)
        self.ids, self.labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        self.vectors, self.alignments = flat("vector", "<i8"), flat("alignments", "<f8")
        self.codes = flat("codes", "<u8").reshape(batch.num_rows, LEVELS, -1)
        self.rest = batch.column("rest").to_numpy()


def _pieces(paths: list[str]) -> Iterator[Piece]:
    for path in paths:
        with files.open_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(ROWS_AT_ONCE):
                yield Piece(batch)


def _candidates(anchors: Anchors, labels: np.ndarray, piece: Piece, alike: bool, least: np.ndarray,
                most: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors, rows and scores of the pairs (with equal labels or not) that may score from ``least`` to ``most``."""
    for label in np.unique(labels):
        own, rows = np.flatnonzero(labels == label), np.flatnonzero((piece.labels == label) == alike)
        own = own[least[own] <= most[own]]
        if len(own) and len(rows):
            low, high = anchors.bounds(own, piece.codes[rows], piece.alignments[rows], piece.rest[rows])
            i, j = np.nonzero((high >= least[own, None]) & (low <= most[own, None]))
            yield own[i], rows[j], score_pairs(anchors.vectors, piece.vectors, own[i], rows[j])


def _mine(block: Piece, paths: list[str], positives: int, negatives: int, low_percent: int,
          high_percent: int) -> dict[str, np.ndarray]:
    anchors, n = Anchors(block.vectors), len(block.ids)
    any_score = np.full(n, np.inf)
    best = Best(n, positives)
    for piece in _pieces(paths):
        for i, j, score in _candidates(anchors, block.labels, piece, True, best.least(), any_score):
            other = block.ids[i] != piece.ids[j]
            best.add(i[other], score[other], piece.ids[j[other]])

    # From here on, each positive is a group; those of an anchor stand together.
    anchor, first = best.group, np.searchsorted(best.group, np.arange(n + 1))
    most, least = np.full(n, -np.inf), np.full(n, np.inf)
    np.maximum.at(most, anchor, high_percent * best.score / 100)
    found = Best(len(anchor), negatives)
    for piece in _pieces(paths):
        least[:] = np.inf
        np.minimum.at(least, anchor, np.maximum(found.least(), low_percent * best.score / 100))
        for i, j, score in _candidates(anchors, block.labels, piece, False, least, most):
            each = first[i + 1] - first[i]
            pair = np.repeat(np.arange(len(i)), each)
            group = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each) + first[i[pair]]
            held, score = best.score[group], score[pair]
            fits = (low_percent * held <= 100 * score) & (100 * score <= high_percent * held)
            found.add(group[fits], score[fits], piece.ids[j[pair[fits]]])
    group = found.group
    return {"anchor_id": block.ids[anchor[group]], "positive_id": best.row[group],
            "rank": np.arange(len(group)) - np.searchsorted(group, group) + 1, "negative_id": found.row,
            "positive_score": best.score[group], "negative_score": found.score}


def coded_rows(rows: DataFrame, is_anchor: Column, scale: int, folder: str) -> DataFrame | None:
    """The rows that take part, as whole numbers with their codes, stored in ``folder``; None if there are none."""
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                       F.coalesce(is_anchor, F.lit(False)).alias("anchor"), x.cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & sound)
    count, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not count:
        return None
    dims = max(64, -(-longest // 64) * 64)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                values = batch.column("embedding")
                vectors = np.zeros((batch.num_rows, dims))
                inside = np.arange(dims) < np.array([len(v) for v in values])[:, None]
                vectors[inside] = np.floor(scale * values.flatten().to_numpy())
                short = (vectors ** 2).sum(1) < LONGEST
                vectors, batch = vectors[short].astype(np.int64), batch.filter(pa.array(short))
                codes, alignments, rest = encode(vectors)
                binary = lambda array: pa.array([row.tobytes() for row in array], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*map(batch.column, ("vec_id", "label", "anchor")), binary(vectors), binary(codes),
                     binary(alignments), pa.array(rest)],
                    names=["vec_id", "label", "anchor", "vector", "codes", "alignments", "rest"])

    rows.repartition(-(-count // FILE_ROWS)).mapInArrow(code, CODED).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label`` (a whole number);
    other columns are not read. For every anchor and each of its best ``positives`` (other rows
    of its label), the best ``negatives`` rows of other labels whose score is between
    ``low_percent`` and ``high_percent`` of the positive's.

    A row with a null id, label, vector or component, or a component that is no finite number,
    takes no part; nor does one too long for exact 64-bit scores. Shorter vectors are filled up
    with zeros. Ties go to the smaller id. Rows that share an id are never each other's
    positive. Without rows or anchors the result is empty.
    """
    spark = rows.sparkSession
    coded = coded_rows(rows, is_anchor, scale, scratch_path(spark, "vectors"))
    if coded is None:
        return spark.createDataFrame([], RESULT)
    paths, anchors = coded.inputFiles(), coded.where("anchor")
    n = anchors.count()
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, -(-n // ANCHORS_AT_ONCE), min(width, n // 32))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ANCHORS_AT_ONCE):
                found = _mine(Piece(whole.slice(start, ANCHORS_AT_ONCE)), paths, positives, negatives,
                              low_percent, high_percent)
                found["rank"] = found["rank"].astype(np.int32)
                yield pa.RecordBatch.from_pydict(found)

    return anchors.repartition(tasks).mapInArrow(mine, RESULT)
