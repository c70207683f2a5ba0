"""An interpolated modified Kneser-Ney trigram model of a corpus, and text scores by it.

Spark counts the word triples of the training texts in buckets by their first two words, then
the pairs that follow from them by their first word, then the words. Each bucket is stored as
sorted arrays of hashes with their counts, which workers map into memory to score texts: only
the pages they touch are read.

The probability of a word after two others is its discounted count there, plus the discounted
mass spread by its probability after the last of the two. Pairs and words are counted by how many
different words they follow, and what the words leave is spread evenly. Discounts for counts of
one, two and more come from the counts of counts. A text starts after a mark of its own and ends
with a token, so that texts of all lengths compare.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.config import scratch_path
from sketchrank.llm.packed import add_up, bucket_of, look_up, map_array, store_array
from sketchrank.llm.texts import hash_words, map_texts, mix, slices, texts_of

#: Words of the longest n-grams.
ORDER = 3
#: Stand for the start and the end of a text.
START, END = np.uint64(1), np.uint64(2)
#: Added to every count by the plain unigram score that the model is compared with.
ADDED = 0.1
#: Bytes of text whose n-grams are counted together before they are shuffled.
COUNTED_BYTES = 16 << 20
#: Bytes of training text for each bucket: a bucket is merged in memory, so their number grows with the corpus.
BUCKET_BYTES = 16 << 20

#: What passes between the counting steps: packed n-grams, or (``part``) the description of a stored bucket.
PACKED = "bucket BIGINT, words BINARY, places BINARY, numbers BINARY, part STRING"


def tokens_in_context(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every token of the texts (words, then an end) below the two before it, and each token's text."""
    words, counts = hash_words(texts)
    text = np.repeat(np.arange(len(texts)), counts + 1)
    ends = np.cumsum(counts + 1) - 1
    grams = np.full((ORDER, len(text)), START)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    grams[-1] = END
    grams[-1, inside] = words
    for row in range(ORDER - 2, -1, -1):
        grams[row, 1:] = grams[row + 1, :-1]
        grams[row, ends - counts] = START
    return grams, text


def pair_key(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + mix(after))


def gram_key(grams: np.ndarray) -> np.ndarray:
    """One hash for each n-gram (a column of word hashes); that of a single word is its own."""
    return reduce(pair_key, grams)


def context_key(grams: np.ndarray) -> np.ndarray:
    """The hash that decides an n-gram's bucket: that of the words before its last, if there are any."""
    return gram_key(grams[:-1] if len(grams) > 1 else grams)


def distinct_grams(grams: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram once, with the sums of its numbers (a row for each kind)."""
    if not grams.shape[1]:
        return grams, numbers
    keys = gram_key(grams)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return grams[:, order[first]], np.add.reduceat(numbers[:, order], first, axis=1)


def squeeze(values: np.ndarray, kind: str = "<u8") -> bytes:
    """Whole numbers as compressed bytes: all lowest bytes first, then all second ones, and so on."""
    values = values.reshape(-1).astype(kind)
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unsqueeze(data: bytes, kind: str = "<u8") -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def pack(grams: np.ndarray, numbers: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row for each bucket: the words of its n-grams, their places among these words, and their numbers.

    Words and n-grams are in order, and words and first places are kept as steps from one to the next.
    """
    bucket = bucket_of(context_key(grams), buckets)
    order = np.argsort(bucket, kind="stable")
    homes, cuts = np.unique(bucket[order], return_index=True)
    rows = []
    for own in np.split(order, cuts[1:]) if len(order) else []:
        words, places = np.unique(grams[:, own], return_inverse=True)
        places = places.reshape(len(grams), -1)
        inner = np.argsort(places[0], kind="stable")
        places = places[:, inner]
        places[0] = np.diff(places[0], prepend=0)
        rows.append((squeeze(np.diff(words, prepend=np.uint64(0))), squeeze(places, "<u4"), squeeze(numbers[:, own[inner]])))
    columns = [pa.array([row[k] for row in rows], pa.binary()) for k in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(homes, pa.int64()), *columns, pa.nulls(len(rows), pa.string())],
                                      names=["bucket", "words", "places", "numbers", "part"])


def unpack(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``size`` words in packed rows, and their numbers."""
    grams, numbers = [np.zeros((size, 0), np.uint64)], [np.zeros((2, 0), np.int64)]
    for row in table.select(["words", "places", "numbers"]).to_pylist():
        places = unsqueeze(row["places"], "<u4").reshape(size, -1).astype(np.int64)
        places[0] = np.cumsum(places[0])
        grams.append(np.cumsum(unsqueeze(row["words"]), dtype=np.uint64)[places])
        numbers.append(unsqueeze(row["numbers"]).reshape(2, -1).astype(np.int64))
    return np.concatenate(grams, 1), np.concatenate(numbers, 1)


def short(keys: np.ndarray) -> np.ndarray:
    """The lower half of 64-bit hashes.

    Within a bucket it tells n-grams apart but for about one unseen in a thousand, which
    passes for a seen one; buckets do not grow with the corpus, so neither does this share.
    """
    return keys.astype("<u4")


def as_words(numbers: np.ndarray) -> np.ndarray:
    """Numbers as 32-bit floats, in the form of the hashes they are stored with."""
    return numbers.astype("<f4").reshape(-1).view("<u4")


def _sorted(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys)
    return [x[order] for x in (keys, *values)]


def bucket_arrays(grams: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """What is stored of a bucket's n-grams of two words or more.

    Hashes of those counted once; hashes and counts of the others; hashes of contexts counted
    once; hashes of the other contexts, with the place of their numbers; and these numbers,
    which many contexts share: a total, and how many n-grams there have a count of one, two and more.
    """
    keys, once = short(gram_key(grams)), counts == 1
    contexts, total, *kinds = add_up(context_key(grams), counts, *(x.astype(np.int64) for x in (once, counts == 2, counts > 2)))
    contexts, single = short(contexts), total == 1
    shared, place = np.unique(np.stack([total, *kinds], 1)[~single], axis=0, return_inverse=True)
    return [_sorted(keys[once])[0], *_sorted(keys[~once], as_words(counts[~once])), _sorted(contexts[single])[0],
            *_sorted(contexts[~single], place.reshape(-1).astype("<u4")), as_words(shared)]


def kneser_ney_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Discounts for counts of one, two and more, from how many counts are one, two, three and four."""
    y = n1 / max(1, n1 + 2 * n2)
    usual = (1 - 2 * y * n2 / max(1, n1), 2 - 3 * y * n3 / max(1, n2), 3 - 4 * y * n4 / max(1, n3))
    return tuple(x if 0 < x < k else 0.75 * k for k, x in zip((1, 2, 3), usual))  # tiny corpora lack some counts


@dataclass
class Model:
    """Where the arrays of each bucket are, and the numbers that hold for the whole corpus."""

    buckets: int
    parts: dict[int, dict[int, tuple[str, list[int]]]]  #: by words of the n-grams, then bucket: a file and the sizes of its arrays
    tokens: int
    vocabulary: int
    pairs: int
    discounts: dict[int, tuple[float, float, float]]  #: by words of the n-grams: for counts of one, two and more
    word_spread: float  #: the share of pairs that the discounts of single words free


def train(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Count the texts of ``docs`` and store the model in ``folder``; an empty table gives an empty model."""
    spark = docs.sparkSession
    texts = texts_of(docs, id_col, text_col)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=COUNTED_BYTES):
            grams, _ = tokens_in_context(part.column("text").to_pylist())
            yield pack(*distinct_grams(grams, np.ones((2, grams.shape[1]), np.int64)), buckets)

    def merge(words: int) -> Callable[[pa.Table], pa.Table]:
        """Store a bucket of n-grams of so many words, and pass on those without their first word.

        The first number of an n-gram is its count in the model: how often it occurs, for the
        longest and those at the start of a text, else how many words it follows. The second
        is always how often it occurs.
        """

        def run(table: pa.Table) -> pa.Table:
            stored = pc.is_valid(table["part"])
            grams, numbers = distinct_grams(*unpack(table.filter(pc.invert(stored)), words))
            counts, seen = numbers
            arrays = bucket_arrays(grams, counts) if words > 1 else [x.astype("<u8").view("<u4") for x in (grams[0], seen, counts)]
            part = {"words": words, "bucket": table["bucket"][0].as_py(), "sizes": list(map(len, arrays)),
                    "path": store_array(folder, f"grams-{words}", np.concatenate(arrays)), "grams": len(counts),
                    "tokens": int(seen.sum()), "counts": [int((counts == k).sum()) for k in (1, 2, 3, 4)]}
            out = [table.filter(stored), pa.table({"bucket": table["bucket"][:1], "part": [json.dumps(part)]})]
            if words > 1 and len(counts):
                follows = np.where(grams[1] == START, counts, 1)
                out.append(pa.Table.from_batches([pack(*distinct_grams(grams[1:], np.stack([follows, seen])), buckets)]))
            return pa.concat_tables(out, promote_options="default").select(table.column_names)

        return run

    rows = texts.mapInArrow(count, PACKED)
    for words in range(ORDER, 0, -1):
        rows = rows.groupBy("bucket").applyInArrow(merge(words), PACKED)
    rows.select("part").write.parquet(f"{folder}/parts")
    parts = [json.loads(row["part"]) for row in spark.read.parquet(f"{folder}/parts").collect()]  # a row per bucket and length
    of = {words: [part for part in parts if part["words"] == words] for words in range(1, ORDER + 1)}
    total = lambda words, name: sum(part[name] for part in of[words])
    counts = {words: [sum(part["counts"][k] for part in of[words]) for k in range(4)] for words in of}
    discounts = {words: kneser_ney_discounts(*counts[words]) for words in of}
    vocabulary, pairs = total(1, "grams"), total(2, "grams")
    ones, twos = counts[1][:2]
    freed = float(np.dot(discounts[1], [ones, twos, vocabulary - ones - twos]))
    return Model(buckets, {words: {part["bucket"]: (part["path"], part["sizes"]) for part in of[words]} for words in of},
                 total(1, "tokens"), vocabulary, pairs, discounts, freed / pairs if pairs else 1.0)


class Scorer:
    """Scores texts by a stored model."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.arrays = {words: {bucket: np.split(map_array(path, "<u4"), np.cumsum(sizes)[:-1]) for bucket, (path, sizes) in parts.items()}
                       for words, parts in model.parts.items()}

    def _in_buckets(self, grams: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """The arrays of each bucket that some of the n-grams belong to, and which these are."""
        bucket = bucket_of(context_key(grams), self.model.buckets)
        order = np.argsort(bucket, kind="stable")
        homes, cuts = np.unique(bucket[order], return_index=True)
        for home, rows in zip(homes.tolist(), np.split(order, cuts[1:])):
            if home in self.arrays[len(grams)]:
                yield self.arrays[len(grams)][home], rows

    def _discounted(self, counts: np.ndarray, words: int) -> np.ndarray:
        return counts - np.array([0, *self.model.discounts[words]])[np.minimum(counts, 3).astype(int)]

    def _chances(self, grams: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probability of the last word of each n-gram after the others, given that after one word less."""
        counts, totals = np.zeros(grams.shape[1]), np.zeros((grams.shape[1], 4))
        for (once, many, numbers, single, contexts, kinds, shared), rows in self._in_buckets(grams):
            context, rows = _sorted(short(context_key(grams[:, rows])), rows)  # searches in order stay within the cache
            totals[rows[look_up(single, context)[1]]] = 1, 1, 0, 0
            place, found = look_up(contexts, context)
            totals[rows[found]] = shared.view("<f4").reshape(-1, 4)[kinds[place[found]]]
            rows = rows[totals[rows, 0] > 0]  # without its context, an n-gram was not seen
            keys, rows = _sorted(short(gram_key(grams[:, rows])), rows)
            counts[rows[look_up(once, keys)[1]]] = 1
            place, found = look_up(many, keys)
            counts[rows[found]] = numbers.view("<f4")[place[found]]
        total = totals[:, 0]
        counts = np.minimum(counts, total)  # a mistaken hash cannot count for more than its context
        left = totals[:, 1:] @ np.array(self.model.discounts[len(grams)])
        return np.where(total > 0, (self._discounted(counts, len(grams)) + left * lower) / np.maximum(total, 1), lower)

    def score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        model = self.model
        grams, text = tokens_in_context(texts)
        seen, follows = np.zeros(len(text)), np.zeros(len(text))
        for (words, *numbers), rows in self._in_buckets(grams[-1:]):
            place, found = look_up(words.view("<u8"), grams[-1, rows])
            seen[rows[found]], follows[rows[found]] = (x.view("<u8")[place[found]] for x in numbers)
        even = 1 / (model.vocabulary + 1)  # every known word, and one place for all others
        chance = self._discounted(follows, 1) / max(1, model.pairs) + model.word_spread * even
        for words in range(2, ORDER + 1):
            chance = self._chances(grams[-words:], chance)
        base = np.log10((seen + ADDED) / (model.tokens + ADDED * (model.vocabulary + 1)))
        by_text = lambda x: np.bincount(text, x, minlength=len(texts))
        return {"n_tokens": by_text(np.ones(len(text))).astype(np.int64), "n_known": by_text(seen > 0).astype(np.int64),
                "base_score": by_text(base), "score": by_text(np.log10(chance))}


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts, the plain unigram score and the model's log10 probability of each text.

    A null or empty text is only an end token. Repeated rows are scored alike; a model of no
    texts gives every token the same chance.
    """

    def start():
        return Scorer(model).score

    return map_texts(texts_of(docs, id_col, text_col), start,
                     "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE")


def held_out_scores(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Train on nine tenths of the documents, told apart by a checksum of the id, and score all."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = train(docs.where(~F.coalesce(held_out, F.lit(False))), scratch_path(spark, "language-model"))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")
