"""Quality rules: which documents are worth keeping, and how their lines were judged.

A linear-chain conditional random field labels every line as content or boilerplate from
simple features of its characters and words; a document is kept if enough of its text is
content. Plain counts (repeated windows and lines, symbols, length) reject the worst first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.llm.texts import hash_windows, hash_words, map_texts, slices, texts_of

#: Fewest words, and the largest share of words in repeated windows (of so many words), to keep a text.
LEAST_WORDS, REPEATED_PERCENT, WINDOW_WORDS = 20, 30, 8
#: Least share of a document's bytes that must be in content lines.
CONTENT_SHARE = 0.5
#: The model is trained on so many labelled documents at most, by so many lines in a row from anywhere in each.
TRAINING_DOCUMENTS, TRAINING_LINES = 2_000, 60

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"

FEATURES = ("bias", "upper_half", "upper_most", "symbols_1", "symbols_5", "bars", "exclaims", "repeated_words",
            "few_words", "sentence_end", "lower_start", "digits")


def _flags(codes: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(codes)] = 1
    return table


_UPPER, _LETTER = _flags(bytes(range(65, 91))), _flags(bytes([*range(65, 91), *range(97, 123)]))
_SYMBOL, _SPACE, _DIGIT = _flags(SYMBOLS), _flags(SPACES), _flags(b"0123456789")
_BAR, _EXCLAIM = _flags(b"|"), _flags(b"!")


@dataclass
class Lines:
    """All lines of some texts, one after another, and the bytes they are cut from."""

    data: np.ndarray  #: every text followed by a line end
    start: np.ndarray  #: first byte of each line
    size: np.ndarray  #: bytes of each line, its end not counted
    text: np.ndarray  #: which text it belongs to
    first: np.ndarray  #: each text's first line

    @classmethod
    def of(cls, texts: list[bytes]) -> Lines:
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        ends = np.flatnonzero(data == 10)
        start = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)[:len(ends)]
        text_end = np.cumsum([len(text) + 1 for text in texts]) - 1
        text = np.searchsorted(text_end, ends)
        return cls(data, start, ends - start, text, np.searchsorted(text, np.arange(len(texts))))

    def count(self, table: np.ndarray) -> np.ndarray:
        """Bytes of each line that ``table`` flags."""
        return np.add.reduceat(table[self.data], self.start, dtype=np.int64) if len(self.start) else self.start


def line_features(lines: Lines) -> np.ndarray:
    """One row of 0/1 features (``FEATURES``) for each line."""
    letters, upper, symbols = lines.count(_LETTER), lines.count(_UPPER), lines.count(_SYMBOL)
    spaces, size = lines.count(_SPACE), np.maximum(lines.size, 1)
    words = np.maximum(spaces, 1)  # the line end counts as one
    last = lines.data[np.maximum(lines.start + lines.size - 1, 0)]
    head = lines.data[lines.start]
    # Words equal to the one before: compare the first eight bytes from each word start on.
    padded = np.concatenate([lines.data, np.zeros(8, np.uint8)])
    space = _SPACE[lines.data].astype(bool)
    begins = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    heads = np.lib.stride_tricks.sliding_window_view(padded, 8)[begins]
    same = np.zeros(len(lines.data), np.uint8)
    same[begins[1:][(heads[1:] == heads[:-1]).all(1)]] = 1
    repeated = np.add.reduceat(same, lines.start, dtype=np.int64)
    return np.stack([
        np.ones(len(size)), 2 * upper > letters, 10 * upper > 9 * letters, 100 * symbols > size, 20 * symbols > size,
        10 * lines.count(_BAR) > words, 10 * lines.count(_EXCLAIM) > words, 5 * repeated > words,
        words < 4, np.isin(last, list(b".?:")), (head >= 97) & (head <= 122), 10 * lines.count(_DIGIT) > size,
    ], 1).astype(float)


@dataclass(frozen=True)
class ContentField:
    """A linear-chain conditional random field over lines: label 1 is content, 0 boilerplate."""

    emission: np.ndarray  #: weight of each feature for label 1; label 0 has weight 0
    transition: np.ndarray  #: weight of going from one label to the next

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Most likely labels of the lines of several texts (Viterbi), all texts in step."""
        n = len(features)
        labels, came = np.zeros(n, np.int8), np.zeros((n, 2), np.int8)
        score = features @ self.emission
        best = np.zeros((n, 2))
        best[:, 1] = score
        length = np.diff(np.append(first, n))
        order = np.argsort(-length, kind="stable")
        alive = np.searchsorted(-length[order], -np.arange(1, length.max(initial=0) + 1), side="right")
        for step in range(1, len(alive)):
            at = first[order[:alive[step]]] + step
            options = best[at - 1][:, :, None] + self.transition  # text, label before, label
            came[at] = options.argmax(1)
            best[at] += options.max(1)
        for step in range(len(alive) - 1, -1, -1):
            at = first[order[:alive[step]]] + step
            final = length[order[:alive[step]]] == step + 1
            following = np.where(final, at, at + 1)
            labels[at] = np.where(final, best[at].argmax(1), came[following, labels[np.minimum(following, n - 1)]])
        return labels


#: The field used when there are no labelled documents: shouting, symbols and menus are boilerplate.
PLAIN_FIELD = ContentField(np.array([2.0, -1, -2, -1, -2, -2, -2, -3, 0, .5, 0, -1]), np.array([[.5, -.5], [-.5, .5]]))


def training_lines(texts: list[bytes]) -> list[np.ndarray]:
    """Features of up to ``TRAINING_LINES`` lines of each text, from a place that a hash of the text picks.

    So beginnings, middles and ends of long texts are learned from alike.
    """
    lines = Lines.of(texts)
    features = line_features(lines)
    runs = []
    for text, own in zip(texts, np.split(features, lines.first[1:])):
        start = xxhash.xxh3_64_intdigest(text) % max(1, len(own) - TRAINING_LINES + 1)
        runs.append(own[start:start + TRAINING_LINES])
    return runs


def train_field(runs: list[np.ndarray], good: np.ndarray, steps: int = 100) -> ContentField:
    """Fit the field by likelihood to the lines (``training_lines``) of texts that all carry the text's own label.

    Gradient ascent on the log-likelihood; the expected features come from the forward and
    backward sums over the lines of each text. A step that makes the likelihood worse is taken
    back and halved, so the weights settle instead of swinging around the best ones.
    """
    if len(set(good.tolist())) < 2:
        return PLAIN_FIELD
    length = np.array(list(map(len, runs)))
    n_steps = int(length.max())
    x, mask = np.zeros((len(runs), n_steps, len(FEATURES))), (length[:, None] > np.arange(n_steps)).astype(float)
    for row, run in zip(x, runs):
        row[:len(run)] = run
    gold = mask * good[:, None]
    both = mask[:, 1:].sum(1)
    n_lines = mask.sum()
    emission, transition = np.zeros(len(FEATURES)), np.zeros((2, 2))
    gold_pairs = np.array([[((1 - good) * both).sum(), 0], [0, (good * both).sum()]])
    rate, best, held, uphill = 1.0, -np.inf, (emission, transition), None
    for _ in range(steps):
        score = np.stack([np.zeros_like(mask), x @ emission], 2) * mask[:, :, None]
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, n_steps):
            joined = np.logaddexp.reduce(ahead[:, t - 1, :, None] + transition, axis=1)
            ahead[:, t] = np.where(mask[:, t, None] > 0, joined + score[:, t], ahead[:, t - 1])
            u = n_steps - 1 - t
            back = np.logaddexp.reduce(transition + (score + behind)[:, u + 1, None, :], axis=2)
            behind[:, u] = np.where(mask[:, u + 1, None] > 0, back, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        reached = (((gold * score[:, :, 1]).sum() + (gold_pairs * transition).sum() - total.sum()) / n_lines
                   - 0.5e-4 * (emission ** 2).sum() - 0.5e-2 * (transition ** 2).sum())
        if reached < best:
            rate /= 2
            emission, transition = (x + rate * way for x, way in zip(held, uphill))
            continue
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * mask
        pairs = np.zeros((2, 2))
        for t in range(1, n_steps):
            both_labels = np.exp(ahead[:, t - 1, :, None] + transition + (score + behind)[:, t, None, :]
                                 - total[:, None, None])
            pairs += (both_labels * mask[:, t, None, None]).sum(0)
        best, held = reached, (emission, transition)
        uphill = (4 * (((gold - content)[:, :, None] * x).sum((0, 1)) / n_lines - 1e-4 * emission),
                  (gold_pairs - pairs) / n_lines - 1e-2 * transition)
        emission, transition = (x + rate * way for x, way in zip(held, uphill))
    return ContentField(*held)


def learn_field(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ContentField:
    """Train on a bounded sample of documents (``texts_of``) whose ``quality`` is 0 or 1, as many of each."""
    labels = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    chosen = [labels.where((F.col("quality") == label) & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents // 2) for label in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))

    def start():
        return lambda batch: {"features": [run.astype("<f4").tobytes() for run in training_lines(batch)]}

    features = map_texts(docs.join(chosen.select("doc_id").distinct(), "doc_id"), start, "features BINARY")
    rows = features.join(chosen, "doc_id").distinct().orderBy("doc_id", "quality", "features").toPandas()
    return train_field([np.frombuffer(run, "<f4").reshape(-1, len(FEATURES)) for run in rows["features"]], rows["quality"].to_numpy(float))


def count_repeats(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many lie in windows of ``WINDOW_WORDS`` words found twice or more in it."""
    words, counts = hash_words(texts, lower=False)
    text = np.repeat(np.arange(len(texts)), counts)
    windows = hash_windows(words, WINDOW_WORDS)
    whole = text[:len(windows)] == text[WINDOW_WORDS - 1:] if len(windows) else np.zeros(0, bool)
    keys = windows + text[:len(windows)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(keys[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        found = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        hits = np.flatnonzero(whole & (twice[found] == keys))
        np.add.at(covered, hits, 1)
        np.add.at(covered, hits + WINDOW_WORDS, -1)
    inside = np.cumsum(covered)[:-1] > 0
    return counts, np.bincount(text[inside], minlength=len(texts))


def count_repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def judge_texts(texts: list[bytes], field: ContentField) -> dict[str, np.ndarray]:
    """The counts, the share of content, and the decision for each text."""
    lines = Lines.of(texts)
    n_words, repeated = count_repeats(texts)
    content = field.decode(line_features(lines), lines.first) * lines.size
    by_text = lambda values: np.bincount(lines.text, values, minlength=len(texts))
    share = by_text(content) / np.maximum(by_text(lines.size), 1)
    points = np.ones(256, np.uint8) - _SPACE
    points[128:192] = 0  # continuation bytes of UTF-8
    failed = (n_words < LEAST_WORDS) | (100 * repeated > REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words, "word_chars": by_text(lines.count(points)).astype(np.int64),
        "n_symbols": by_text(lines.count(_SYMBOL)).astype(np.int64),
        "n_dup_lines": np.array([count_repeated_lines(text) for text in texts], np.int64),
        "n_repeat_words": repeated, "base_failed": failed, "content_share": share,
        "kept": ~failed & (share >= CONTENT_SHARE),
    }


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts and a decision (``kept``) per document.

    A null or empty text has no words and is not kept. Repeated rows are judged alike, each
    with its row. ``labels`` (doc_id, quality) train the line model; where they are missing
    or all alike, a fixed plain model is used.
    """
    texts = texts_of(docs, id_col, text_col)
    field = learn_field(texts, labels)
    return map_texts(texts, lambda: lambda batch: judge_texts(batch, field),
                     "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
                     "base_failed BOOLEAN, kept BOOLEAN, content_share DOUBLE")


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) that ``judge_documents`` keeps.

    Python workers get the texts alone and send back only the decisions, however wide the rows are.
    """
    field = learn_field(texts_of(docs), labels)

    @F.arrow_udf("boolean")
    def kept(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = slices([pa.RecordBatch.from_arrays([batch], names=["text"])])
            found = [judge_texts(part.column("text").to_pylist(), field)["kept"] for part in parts]
            yield pa.array(np.concatenate([np.zeros(0, bool), *found]))

    return docs.where(kept(F.coalesce(docs["text"].cast("string").cast("binary"), F.lit(b""))))
