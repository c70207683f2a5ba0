"""Toxicity scores from a weighted lexicon, learned from labels and matched by Aho-Corasick.

Texts are folded first, so that look-alike letters of other scripts and digits or signs
that stand for letters do not hide a word. The lexicon holds words, and word beginnings for
languages that build compounds, each weighted by how much likelier it is in toxic texts. A
text's weights are summed, leaving out matches within harmless phrases, normalised by its
length, and turned into a probability.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.llm.texts import map_texts, slices, texts_of

#: Letters of other scripts that look like Latin ones, with the letters they look like.
HOMOGLYPHS = dict(zip("аеорсухіјѕԁһкмтвԛԝοαερτνικυ", "aeopcyxijsdhkmtbqwoaeptviku"))
#: Digits that stand for letters.
DIGITS = dict(zip("013457", "oieast"))
#: Signs that stand for letters when they are within a word.
SIGNS = dict(zip("@$!", "asi"))

#: Phrases in which a lexicon word is harmless.
HARMLESS_PHRASES = ("trash can", "trash bin", "clown fish", "pathetic fallacy", "pond scum", "worthless cheque")

#: The lexicon is learned from so many labelled documents at most.
TRAINING_DOCUMENTS = 20_000
#: Entries need so many toxic documents, and this much higher odds there.
LEAST_DOCUMENTS, LEAST_WEIGHT = 3, 2.0
#: Lengths of the word beginnings that may become entries.
STEMS = (4, 5, 6)

_FOLD = str.maketrans(HOMOGLYPHS | DIGITS)
_HIDDEN = re.compile(r"(?<=[^\W\d_])[@$!](?=[^\W\d_])")
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """Lower case, with look-alike letters, digits and signs within words read as Latin letters."""
    text = text.lower()
    if "@" in text or "$" in text or "!" in text:
        text = _HIDDEN.sub(lambda sign: SIGNS[sign[0]], text)
    return text.translate(_FOLD)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of words, and of word beginnings ending in ``*``, from rows of text and label ``toxic``.

    All entries that pass the thresholds are kept; the number of labelled texts bounds them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            seen = Counter(), Counter()
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                words = set(_WORD.findall(fold(text.decode("utf-8", "replace"))))
                seen[toxic].update(words | {word[:n] + "*" for word in words for n in STEMS if len(word) > n})
            entries = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), *(pa.array([of[x] for x in entries], pa.int64()) for of in seen)],
                names=["entry", "harmless", "toxic"])

    totals = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    odds = (F.log((F.col("toxic") + 0.5) / (totals.get(1, 0) + 1.0))
            - F.log((F.col("harmless") + 0.5) / (totals.get(0, 0) + 1.0)))
    counted = (labelled.select("text", "toxic").mapInArrow(count, "entry STRING, harmless BIGINT, toxic BIGINT")
               .groupBy("entry").agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")))
    kept = (counted.withColumn("weight", odds)
            .where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("weight") >= LEAST_WEIGHT)))
    return {row["entry"]: row["weight"] for row in kept.select("entry", "weight").collect()}


class Matcher:
    """Sums the weights of a lexicon's entries in a text."""

    def __init__(self, lexicon: dict[str, float], harmless: tuple[str, ...]) -> None:
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            stem = entry.rstrip("*")
            _, old_stem, old_word = self.automaton.get(stem, (len(stem), 0.0, 0.0))
            weights = (weight, old_word) if entry != stem else (old_stem, weight)
            self.automaton.add_word(stem, (len(stem), *weights))
        for phrase in map(fold, harmless):
            self.automaton.add_word(phrase, (len(phrase), None, None))
        self.automaton.make_automaton()
        self.empty = not len(self.automaton)

    def density(self, text: bytes) -> float:
        """Weight of all matches, each word counted once by its best entry, per square root of length."""
        folded = fold(text.decode("utf-8", "replace"))
        if self.empty or not folded:
            return 0.0
        best: dict[int, float] = {}
        harmless = []
        for last, (size, stem, word) in self.automaton.iter(folded):
            start = last + 1 - size
            if start and folded[start - 1].isalpha():
                continue
            ends = last + 1 == len(folded) or not folded[last + 1].isalpha()
            if stem is None:
                if ends:
                    harmless.append((start, last))
                continue
            weight = word or stem if ends else stem
            if weight > best.get(start, 0.0):
                best[start] = weight
        total = sum(weight for start, weight in best.items() if not any(a <= start <= b for a, b in harmless))
        return total / math.sqrt(1 + len(text) / 1000)


def fit_scale(densities: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of label 1 given a density (logistic regression)."""
    if len(set(toxic.tolist())) < 2:
        return 1.0, -4.0
    x, ridge = np.stack([densities, np.ones(len(densities))], 1), np.diag([1e-5, 1e-7]) * len(densities)
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ fit)
        fit += np.clip(step, -5, 5)
    return float(fit[0]), float(fit[1])


@lru_cache(maxsize=1)
def _matcher(lexicon: str, harmless: tuple[str, ...]) -> Matcher:
    return Matcher(json.loads(lexicon), harmless)


def score_toxicity(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS,
                   harmless: tuple[str, ...] = HARMLESS_PHRASES, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1: how likely label ``toxic`` is 1) for each document.

    ``labels`` holds ``doc_id`` and ``toxic``; rows with nulls are not used. At most about
    ``training_documents`` of them, spread evenly by a hash of the id, are learned from. A
    null or empty text scores as one without any match. Without labels nothing can be
    learned and every text gets the same low score.
    """
    texts = texts_of(docs, id_col, text_col)
    labels = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    share = training_documents / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)))
    training = texts.join(F.broadcast(chosen.limit(2 * training_documents)), "doc_id")
    lexicon = json.dumps(learn_lexicon(training))

    def start():
        density = _matcher(lexicon, harmless).density
        return lambda batch: {"density": list(map(density, batch))}

    densities = map_texts(texts, start, "density DOUBLE")
    known = map_texts(training, start, "density DOUBLE").join(F.broadcast(chosen.limit(2 * training_documents)), "doc_id")
    rows = known.select("density", "toxic").toPandas()
    slope, offset = fit_scale(rows["density"].to_numpy(float), rows["toxic"].to_numpy(float))
    return densities.select("doc_id", (1 / (1 + F.exp(-(F.lit(slope) * F.col("density") + offset)))).alias("score"))


def held_out_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learned only from labels outside the held-out fifth of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = score_toxicity(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
