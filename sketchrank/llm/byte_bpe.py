"""Byte-level BPE encoding and decoding of whole corpora by a file of merge ranks.

Each text is split by a pattern and each piece is merged on its own. The pairs of a piece
wait in buckets, one per merge rank; a bitmap over the ranks, itself summed up by a second
bitmap, finds the lowest waiting rank with two find-first-set steps. A piece of a million
bytes thus costs a million cheap steps, not a scan of all pairs for every merge.

A null text counts as empty and has no ids. Bytes that are not UTF-8 are read as U+FFFD.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.llm.texts import map_texts, texts_of

#: How texts are split before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a worker remembers, and the longest piece worth remembering.
CACHED_PIECES, CACHED_LENGTH = 600_000, 48

#: log2 of the ranks that one word of the lower bitmap covers.
WORD_SHIFT = 8


class Merger:
    """Merges pieces by rank: the lowest waiting rank first, and there the leftmost pair.

    Positions wait in ``buckets[rank]``; bit ``rank`` of the lower bitmap ``words`` says that
    the bucket has any, and bit ``k`` of ``summary`` that ``words[k]`` is not zero. All three
    are empty again after each piece and so are made only once.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        size = max(ranks.values(), default=0) + 1
        self.buckets: list[list[int]] = [[] for _ in range(size)]
        self.words = [0] * ((size >> WORD_SHIFT) + 1)

    def merge(self, piece: bytes) -> list[int]:
        rank_of, buckets, words = self.ranks.get, self.buckets, self.words
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        n, summary, below = len(piece), 0, (1 << WORD_SHIFT) - 1
        end = list(range(1, n + 1))  # the part that starts at i ends before end[i]
        before = list(range(-1, n - 1))  # and follows the part that starts at before[i]
        pair = [rank_of(piece[i:i + 2]) for i in range(n)]  # rank of merging it with the next
        pair[-1] = None
        for i, rank in enumerate(pair):
            if rank is not None:
                buckets[rank].append(i)
                words[rank >> WORD_SHIFT] |= 1 << (rank & below)
                summary |= 1 << (rank >> WORD_SHIFT)
        while summary:
            high = (summary & -summary).bit_length() - 1
            word = words[high]
            rank = (high << WORD_SHIFT) + (word & -word).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                words[high] = word = word & (word - 1)
                if not word:
                    summary &= summary - 1
            if pair[i] != rank:
                continue  # stale: the pair has changed since it was queued
            gone = end[i]
            end[i] = after = end[gone]
            pair[gone] = pair[i] = None
            changed = []
            if after < n:
                before[after] = i
                changed.append((i, end[after]))
            if i:
                changed.append((before[i], after))
            for start, stop in changed:
                pair[start] = rank = rank_of(piece[start:stop])
                if rank is not None:
                    heappush(buckets[rank], start)
                    words[rank >> WORD_SHIFT] |= 1 << (rank & below)
                    summary |= 1 << (rank >> WORD_SHIFT)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i:end[i]]])
            i = end[i]
        return ids


class _Pieces(dict):
    """Little-endian 32-bit ids of pieces, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.merge = Merger(ranks).merge

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """Encoder and decoder for one vocabulary, given as the text of its rank file."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> None:
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.split = regex.compile(pattern).findall
        self.pieces = _Pieces(ranks)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, text: bytes) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text.decode("utf-8", "replace"))))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes, pattern: str) -> Codec:
    return Codec(rank_lines, pattern)


def _shared_codec(docs: DataFrame, ranks_path: str, pattern: str):
    """A function giving each worker its codec; the rank file (about a megabyte) is read once."""
    with open(ranks_path, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())
    return lambda: _codec(lines.value, pattern)


def default_ranks() -> str:
    """The rank file used when none is named, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN,
           id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` (binary, little-endian unsigned 32-bit) of each document.

    One row per input row: repeated rows are encoded again, an empty or null text gives
    empty ``token_ids``, and an empty table an empty result.
    """
    codec = _shared_codec(docs, ranks_path or default_ranks(), pattern)

    def start():
        encode_text = codec().encode
        return lambda texts: {"token_ids": list(map(encode_text, texts))}

    return map_texts(texts_of(docs, id_col, text_col, carry), start, "token_ids BINARY")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``token_ids`` stand for; null ids give none."""
    codec = _shared_codec(encoded, ranks_path or default_ranks(), SPLIT_PATTERN)

    def start():
        decode_ids = codec().decode
        return lambda texts: {"token_ids": texts, "decoded": list(map(decode_ids, texts))}

    ids = F.coalesce(F.col("token_ids"), F.lit(b"")).alias("text")
    return map_texts(encoded.select("doc_id", ids), start, "token_ids BINARY, decoded BINARY")


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document: number of tokens and SHA-256 of its ids and of the bytes they decode to."""
    return decode(encode(docs, ranks_path), ranks_path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
