"""The best documents of a corpus for each of many queries, ranked by the words they share.

A first pass over the texts keeps how often each document has the words of the queries, in
shards of bounded size. Documents are dealt to shards as they come, so the posting list of a very
frequent word is spread over all shards.

In a shard, the posting list of a word is cut into blocks of similar documents: each goes to the
nearest of some documents picked from the list. A block keeps, for every word, the largest score
that one of its documents gets for it. Summed over the words of a query, these are a ceiling for
all documents of the block, and only blocks whose ceiling is below the scores already found are
skipped. So results are those of scoring every document.

Scores are whole numbers, so they don't depend on the order of additions: a word's weight is
``floor(1000 * ln((2 N + 2) / (2 df + 1)))`` of ``N`` documents and ``df`` with the word, times
``10^9 tf div (1000 tf + 12 m)`` for ``tf`` occurrences, where ``m`` is
``75 + 25 * length div mean length``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sketchrank.config import scratch_path
from sketchrank.llm.license_notices import WORD_BYTES
from sketchrank.llm.texts import slices, texts_of

#: Words of documents in a shard.
SHARD_WORDS = 1 << 20
#: Documents per picked one when a posting list is cut into blocks.
BLOCK = 32
#: Numbers that describe a document when similar ones are sought.
SKETCH = 16
#: Largest number of places in a table of words by block for each one that may be filled.
DENSE = 32
#: Bytes of queries searched in one pass over the documents.
QUERY_BYTES = 64 << 20

SHARDS = "docs BIGINT, words BIGINT, ids BINARY, lengths BINARY, sizes BINARY, terms BINARY, counts BINARY"


def split_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


def _shards(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Occurrences of the words of ``vocabulary`` per document, in one row per shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, words = [], 0, 0  # per document: id, length, its words of the vocabulary and their counts
        size = 0

        def shard() -> pa.RecordBatch:
            ids, lengths, terms, counts = zip(*held) if held else ((), (), (), ())
            joined = lambda parts: np.concatenate([np.zeros(0, "<i4"), *parts]).astype("<i4").tobytes()
            return pa.RecordBatch.from_pydict({
                "docs": [docs], "words": [words], "ids": [np.array(ids, "<i8").tobytes()],
                "lengths": [np.array(lengths, "<i8").tobytes()], "sizes": [np.array([len(x) for x in terms], "<i4").tobytes()],
                "terms": [joined(terms)], "counts": [joined(counts)]})

        for part in slices(batches):
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                found = split_words(text)
                if not found:
                    continue
                docs, words = docs + 1, words + len(found)
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                if known:
                    held.append((doc, len(found), np.fromiter(known.keys(), "<i4", len(known)),
                                 np.fromiter(known.values(), "<i4", len(known))))
                    size += len(known)
                if size >= SHARD_WORDS:
                    yield shard()
                    held, docs, words, size = [], 0, 0, 0
        if docs:
            yield shard()

    return texts_of(docs).where("doc_id IS NOT NULL").mapInArrow(run, SHARDS)


def _document_counts(shards: DataFrame) -> DataFrame:
    """``term, docs``: the number of documents with each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for terms in batch.column("terms").to_pylist():
                new = np.bincount(np.frombuffer(terms, "<i4"), minlength=len(total))
                new[:len(total)] += total
                total = new
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": term, "docs": total[term]})

    return shards.select("terms").mapInArrow(count, "term BIGINT, docs BIGINT").groupBy("term").agg(F.sum("docs").alias("docs"))


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + sizes[i] - 1`` of every run, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class Blocks:
    """A posting list in blocks of similar documents, each with its largest score for every word."""

    def __init__(self, shard: Shard, docs: np.ndarray):
        picked = shard.sketches[docs[BLOCK // 2::BLOCK]]
        nearest = (shard.sketches[docs] @ picked.T).argmax(1) if len(picked) > 1 else np.zeros(len(docs), np.int64)
        order = np.argsort(nearest, kind="stable")
        self.docs = docs[order]
        _, self.starts, self.sizes = np.unique(nearest[order], return_index=True, return_counts=True)
        sizes = shard.sizes[self.docs]
        place = _runs(shard.starts[self.docs], sizes)
        block = np.repeat(np.repeat(np.arange(len(self.starts)), self.sizes), sizes)
        key = block * len(shard.weights) + shard.terms[place]
        if len(self.starts) * len(shard.weights) <= DENSE * max(len(key), 1000):
            table = np.full(len(self.starts) * len(shard.weights), -1)  # quicker than sorting, unless it were mostly empty
            np.maximum.at(table, key, shard.scores[place])
            keys = np.flatnonzero(table >= 0)
            self.largest = table[keys]
        else:
            order = np.argsort(key)
            first = np.flatnonzero(np.diff(key[order], prepend=-1))
            keys = key[order][first]
            self.largest = np.maximum.reduceat(shard.scores[place[order]], first)
        self.terms = keys % len(shard.weights)
        self.first = np.searchsorted(keys, np.arange(len(self.starts)) * len(shard.weights))

    def ceilings(self, wanted: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.largest * wanted[self.terms], self.first)


class Shard:
    """Scores of some documents for the words of the queries, with posting lists cut into blocks on first use."""

    def __init__(self, row: dict, docs: int, words: int, weights: np.ndarray):
        self.weights, self.ids = weights, np.frombuffer(row["ids"], "<i8")
        self.sizes = np.frombuffer(row["sizes"], "<i4").astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.frombuffer(row["terms"], "<i4")
        doc, count = np.repeat(np.arange(len(self.ids)), self.sizes), np.frombuffer(row["counts"], "<i4").astype(np.int64)
        long = 75 + 25 * np.frombuffer(row["lengths"], "<i8") * docs // words
        self.scores = weights[self.terms] * (10 ** 9 * count // (1000 * count + 12 * long[doc]))
        by_term = np.argsort(self.terms, kind="stable")
        self.listed, self.list_ends = doc[by_term], np.searchsorted(self.terms[by_term], np.arange(len(weights) + 1))
        self.top = np.zeros(len(weights), np.int64)
        np.maximum.at(self.top, self.terms, self.scores)
        signs = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SKETCH, len(weights)))
        sketches = np.stack([np.bincount(doc, self.scores * sign[self.terms], len(self.ids)) for sign in signs], 1)
        self.sketches = sketches / np.maximum(np.sqrt((sketches ** 2).sum(1, keepdims=True)), 1)
        self.blocks: dict[int, Blocks] = {}

    def _blocks(self, term: int) -> Blocks:
        if term not in self.blocks:
            self.blocks[term] = Blocks(self, self.listed[self.list_ends[term]:self.list_ends[term + 1]])
        return self.blocks[term]

    def search(self, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for a query, in no order."""
        ceilings = self.top[terms] * counts
        order = np.argsort(-ceilings, kind="stable")
        left = np.cumsum(ceilings[order][::-1])[::-1]  # what documents with none of the words before can reach
        wanted = np.zeros(len(self.weights), np.int64)
        wanted[terms] = counts
        docs, scores, least, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), 1, np.zeros(len(self.ids), bool)
        for term, reach in zip(terms[order], left):
            if reach < least:
                break
            blocks = self._blocks(term)
            open_ = np.flatnonzero(blocks.ceilings(wanted) >= least)
            new = blocks.docs[_runs(blocks.starts[open_], blocks.sizes[open_])]
            new = new[~seen[new]]
            if not len(new):
                continue
            seen[new] = True
            sizes = self.sizes[new]
            place = _runs(self.starts[new], sizes)
            gained = np.add.reduceat(self.scores[place] * wanted[self.terms[place]], np.cumsum(sizes) - sizes)
            docs, scores = np.append(docs, new[gained >= least]), np.append(scores, gained[gained >= least])
            best = np.lexsort((self.ids[docs], -scores))[:k]
            docs, scores = docs[best], scores[best]
            least = scores[-1] if len(scores) == k else 1
        return self.ids[docs], scores


def _search(docs: DataFrame, items: list, k: int) -> DataFrame:
    """``query, item_id, doc_id, score``: the best documents of each shard for each of ``items``."""
    vocabulary: dict[bytes, int] = {}
    queries = []
    for item in items:
        found = Counter(vocabulary.setdefault(word, len(vocabulary)) for word in split_words((item["text"] or "").encode()))
        if found:
            queries.append((item["item_id"], np.array([*found.keys()]), np.array([*found.values()])))

    spark = docs.sparkSession
    folder = scratch_path(spark, "lexical-search")
    _shards(docs, vocabulary).write.parquet(folder)
    shards = spark.read.parquet(folder)
    n_docs, n_words = shards.agg(F.sum("docs"), F.sum("words")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, held_by in _document_counts(shards).collect():  # a row per word of the queries
        weights[term] = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = Shard(batch.slice(row, 1).to_pylist()[0], n_docs, n_words, weights)
                if len(shard.ids):
                    found = [shard.search(terms, counts, k) for _, terms, counts in queries]
                    sizes = [len(ids) for ids, _ in found]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(np.arange(len(queries)), sizes)),
                        pa.array([q[0] for q, n in zip(queries, sizes) for _ in range(n)], pa.int64()),
                        *(pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1))],
                        names=["query", "item_id", "doc_id", "score"])

    return shards.mapInArrow(run, "query BIGINT, item_id BIGINT, doc_id BIGINT, score BIGINT")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` for each of ``queries`` (``item_id``, ``text``).

    ``rank`` counts from 1, the highest score first, ties by smaller ``doc_id``; only documents
    with a score above 0 are listed. A word that a query repeats counts as often. Texts that are
    null or have no words match nothing and count as no documents, nor do documents without an
    id. Equal rows of ``queries`` count once; rows that share an id only are ranked one by one.
    Repeated documents are ranked one by one. Other columns are not read.
    """
    spark = docs.sparkSession
    queries = queries.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // QUERY_BYTES)  # each is small enough for the driver and the workers, however many queries there are
    found = spark.createDataFrame([], "item_id BIGINT, rank INT, doc_id BIGINT, score BIGINT")
    for part in range(parts):
        items = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = _search(docs, items, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found = found.union(ranked.select("item_id", "rank", "doc_id", "score"))
    return found
