"""Removes passages that an earlier document already has, found by merging Burrows-Wheeler transforms.

Two places of the corpus repeat each other if the same string of ``LENGTH`` bytes starts there.
To compare only places that can, every window of that length is assigned to the smallest
hash among its grams; equal windows have the same one. Neighbouring windows with the same
hash form a segment, and segments whose hash only one document has are dropped.

Segments that share a hash meet in one bucket. There they are split into shards whose
Burrows-Wheeler transforms are merged by refining their interleaving: each pass puts the
merged order right for two more leading symbols by a stable distribution of the symbols before,
and keeps track of which neighbours still agree. Once ``LENGTH`` symbols are right, the neighbours that
agree are the repeated strings, without having sorted the suffixes of all shards together.

For each segment the smallest document id that has each of its windows is stored in sorted
files. A last pass over the texts looks its segments up there and cuts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sketchrank.config import scratch_path
from sketchrank.llm.packed import add_up, bucket_of, bucket_rows, joined_array, look_up, map_array, store_array
from sketchrank.llm.texts import mix, slices, texts_of

#: Bytes of the shortest passage that counts as repeated.
LENGTH = 50
#: Bytes of the grams that windows are assigned by.
GRAM = 20
#: Segments hold so many windows at most.
MOST_WINDOWS = 64
#: Transforms are merged for about so many bytes of segments at once, which stay in a processor's cache.
MERGED_BYTES = 200_000
#: Grams of about so many bytes of text are hashed at once, for the same reason.
CUT_BYTES = 1 << 16
#: Bytes of text for each bucket: a bucket is merged in memory, so their number grows with the corpus.
BUCKET_BYTES = 32 << 20

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Segments:
    """Runs of windows with the same smallest gram, in some concatenated texts."""

    data: np.ndarray  #: the bytes
    start: np.ndarray  #: first byte of each segment
    windows: np.ndarray  #: how many windows it has; its text is ``LENGTH - 1`` bytes longer
    key: np.ndarray  #: a hash of the smallest gram, spread evenly over all buckets
    text: np.ndarray  #: which text it is in

    def where(self, chosen: np.ndarray) -> Segments:
        return Segments(self.data, self.start[chosen], self.windows[chosen], self.key[chosen], self.text[chosen])

    def hashes(self) -> np.ndarray:
        """A hash of each segment's bytes, from sums over all bytes up to its ends."""
        powers, inverse = (np.full(len(self.data) + 1, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64)))
        powers[0] = inverse[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(inverse, out=inverse)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODES[self.data] * powers[:-1], out=sums[1:])
        end = self.start + self.windows + LENGTH - 1
        return mix((sums[end] - sums[self.start]) * inverse[self.start] + self.windows.astype(np.uint64))

    def bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The segments' bytes, one after another, and their lengths."""
        size = self.windows + LENGTH - 1
        shift = np.repeat(self.start - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        return self.data[np.arange(len(shift)) + shift], size


def least_grams(data: np.ndarray) -> np.ndarray:
    """For every window that starts in ``data`` (but its last 64 bytes): the smallest hash among its grams."""
    n = len(data) - 64
    words = np.empty(n + 16, np.uint64)  # the eight bytes from each byte on, as one number
    for k in range(8):
        own = words[k::8]
        own[:] = data[k:k + 8 * len(own)].view(np.uint64)
    least = mix(words[:n] + np.uint64(3) * mix(words[8:n + 8] + np.uint64(3) * (words[12:n + 12] >> np.uint64(32))))
    reach, span = LENGTH - GRAM + 1, 1
    while span < reach:  # over twice as many grams each time
        step = min(span, reach - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    return least


def cut_segments(texts: list[bytes]) -> Segments:
    """All windows of the texts, as segments; texts shorter than a window have none."""
    size = np.array([len(text) for text in texts], np.int64)
    n, none, end = int(size.sum()), np.zeros(0, np.int64), np.cumsum(size)
    padded = np.frombuffer(b"".join([*texts, bytes(64 + CUT_BYTES)]), np.uint8)
    if n < LENGTH:
        return Segments(padded[:n], none, none, none.astype(np.uint64), none)
    least = np.empty(n, np.uint64)
    for start in range(0, n, CUT_BYTES):  # the last windows of a piece need the bytes after it
        stop = min(n, start + CUT_BYTES)
        least[start:stop] = least_grams(padded[start:stop + 128])[:stop - start]
    new = np.ones(n, bool)
    new[1:] = least[1:] != least[:-1]
    new[(end - size)[size > 0]] = True
    short = end[:, None] - np.arange(1, LENGTH)  # no window starts in the last bytes of a text
    new[short[short >= (end - size)[:, None]]] = False
    first = np.flatnonzero(new)
    text = np.searchsorted(end, first, side="right")
    run = np.minimum(np.append(first[1:], n), end[text] - LENGTH + 1) - first
    key = mix(least[first])
    if len(run) and run.max() > MOST_WINDOWS:  # repetitive text
        pieces = -(-run // MOST_WINDOWS)
        before = MOST_WINDOWS * (np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        first, run, key, text = (np.repeat(x, pieces) for x in (first, run, key, text))
        first, run = first + before, np.minimum(run - before, MOST_WINDOWS)
    return Segments(padded[:n], first, run, key, text)


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix, in the order of its first ``depth`` symbols at least; the last is followed by the first."""
    n = len(symbols)
    around = np.resize(symbols, n + 8)
    packed = np.zeros(n, np.uint64)
    for k in range(8):  # eight symbols as one number
        packed = packed << np.uint64(8) | around[k:n + k]
    span, order = 8, np.argsort(packed)
    while span < depth:
        ordered = packed[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
        packed, span = rank << np.uint64(32) | np.roll(rank, -span), 2 * span
        order = np.argsort(packed)
    return order


def merge_transforms(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the suffix orders of shards of terminated strings (0 ends one) by refining their interleaving.

    Returns the place (in the shards put one after another) of each suffix in merged order, and
    a number that is equal for neighbours with the same first ``depth`` symbols.
    """
    orders = [sort_suffixes(shard, depth) for shard in shards]
    size = [len(shard) for shard in shards]
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), size)
    block, before = np.zeros(len(source), np.int32), np.empty(len(source), np.uint16)
    # The transform of a shard: the symbols before each suffix, two at a time, so that half as many passes do.
    ones = [np.roll(shard, 1).astype(np.uint16) for shard in shards]
    twos = [np.roll(one, 1) << 8 | one for one in ones]
    one, two = (np.concatenate([x[order] for x, order in zip(step, orders)]) for step in (ones, twos))
    for transforms in [one] * (depth % 2) + [two] * (depth // 2):
        before[np.argsort(source, kind="stable")] = transforms
        moved = np.argsort(before, kind="stable")
        symbols, old, source = before.take(moved), block.take(moved), source.take(moved)
        fresh = np.ones(len(moved), bool)
        fresh[1:] = (symbols[1:] != symbols[:-1]) | (old[1:] != old[:-1])
        np.cumsum(fresh, out=block)
    place = np.empty(len(source), np.int64)
    place[np.argsort(source, kind="stable")] = np.concatenate([
        order + start for order, start in zip(orders, np.cumsum([0, *size[:-1]]))])
    return place, block


def first_holders(data: np.ndarray, size: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For every window of some different segments, in order: the smallest document with the same bytes."""
    n = len(size)
    end = np.cumsum(size + 1)
    symbols = np.zeros(int(end[-1]), np.uint8)
    inside = np.ones(len(symbols), bool)
    inside[end - 1] = False
    symbols[inside] = np.minimum(data, 254) + 1  # UTF-8 has no bytes above 244
    middle = int(end[n // 2 - 1]) if n > 1 else 0
    shards = [shard for shard in (symbols[:middle], symbols[middle:]) if len(shard)]
    place, block = merge_transforms(shards, LENGTH)
    owner = np.repeat(np.arange(n), size + 1)
    whole = np.arange(len(symbols)) + LENGTH < end[owner]
    kept = whole[place]
    place, block = place[kept], block[kept]
    starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    least = np.minimum.reduceat(doc[owner[place]], starts)
    out = np.empty(len(symbols), np.int64)
    out[place] = np.repeat(least, np.diff(np.append(starts, len(place))))
    return out[whole]


def merge_segments(key: np.ndarray, hashes: np.ndarray, size: np.ndarray, data: np.ndarray, low: np.ndarray,
                   high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge the segments of one bucket; for those with an earlier holder: hash, runs of equal holders."""
    start = np.concatenate([[0], np.cumsum(size)[:-1]])
    order = np.lexsort((hashes, key))
    first = np.flatnonzero(np.concatenate([[True], (hashes[order][1:] != hashes[order][:-1]) | (key[order][1:] != key[order][:-1])]))
    low, high = np.minimum.reduceat(low[order], first), np.maximum.reduceat(high[order], first)
    order = order[first]
    key, hashes, size, start = key[order], hashes[order], size[order], start[order]
    group = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    alone = np.repeat(np.diff(np.append(group, len(key))) == 1, np.diff(np.append(group, len(key))))
    windows = size - LENGTH + 1
    holders = [np.zeros(0, np.int64)] * len(key)
    for k in np.flatnonzero(alone & (low < high)):
        holders[k] = low[k:k + 1]  # one run: all copies are alike
    rest = np.flatnonzero(~alone)
    cuts, held = [0], 0
    for k in range(1, len(rest)):  # whole groups of about the wanted size
        held += size[rest[k - 1]]
        if held >= MERGED_BYTES and key[rest[k]] != key[rest[k - 1]]:
            cuts.append(k)
            held = 0
    runs = [np.ones(1, np.int64)] * len(key)
    for a, b in zip(cuts, [*cuts[1:], len(rest)]):
        some = rest[a:b]
        if not len(some):
            continue
        shift = np.repeat(start[some] - np.concatenate([[0], np.cumsum(size[some])[:-1]]), size[some])
        found = first_holders(data[np.arange(len(shift)) + shift], size[some], low[some])
        ends = np.cumsum(windows[some])
        for k, part in zip(some.tolist(), np.split(found, ends[:-1])):
            if part.min() < high[k]:
                edge = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
                holders[k], runs[k] = part[edge], np.diff(np.append(edge, len(part)))
    kept = np.array([k for k in range(len(key)) if len(holders[k])], np.int64)
    kept = kept[np.argsort(hashes[kept])]
    for k in kept[alone[kept]].tolist():
        runs[k] = windows[k:k + 1]
    none = np.zeros(0, np.int64)
    count = np.array([len(runs[k]) for k in kept], np.int64)
    return (hashes[kept], np.cumsum(count) - count, count, np.concatenate([none, *(runs[k] for k in kept)]),
            np.concatenate([none, *(holders[k] for k in kept)]))


FILES = {"hashes": "<u8", "first_run": "<i8", "runs": "<i8", "run_windows": "<i8", "run_holder": "<i8"}


def find_repeats(texts: DataFrame, folder: str) -> list[dict[str, str]]:
    """Store which windows of the corpus an earlier document has; returns the files of each bucket."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = cut_segments(part.column("text").to_pylist())
            order = np.argsort(found.key, kind="stable")
            key, text = found.key[order], found.text[order]
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
            several = (np.minimum.reduceat(text, first) < np.maximum.reduceat(text, first)) if len(key) else key
            yield bucket_rows(bucket_of(key[first], n), keys=key[first], several=several.astype(np.uint8))

    def shared(table: pa.Table) -> pa.Table:
        keys, texts_with = add_up(joined_array(table, "keys", "<u8"), joined_array(table, "several", "u1").astype(np.int64) + 1)
        return pa.table({"bucket": [table["bucket"][0].as_py()], "keys": [store_array(folder, "keys", keys[texts_with > 1])]})

    texts.mapInArrow(grams, "bucket BIGINT, keys BINARY, several BINARY").groupBy("bucket").applyInArrow(
        shared, "bucket BIGINT, keys STRING").write.parquet(f"{folder}/grams")
    key_files = {row["bucket"]: row["keys"] for row in spark.read.parquet(f"{folder}/grams").collect()}  # a row per bucket

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {bucket: map_array(path, "<u8") for bucket, path in key_files.items()}
        for part in slices(batches):
            found = cut_segments(part.column("text").to_pylist())
            found = found.where(np.argsort(found.key, kind="stable"))
            bucket, chosen = bucket_of(found.key, n), np.zeros(len(found.key), bool)
            cuts = np.searchsorted(bucket, np.arange(n + 1))
            for k, keys in known.items():
                own = slice(cuts[k], cuts[k + 1])
                chosen[own] = look_up(keys, found.key[own])[1]
            found = found.where(chosen)
            doc, hashes = part.column("doc_id").to_numpy(zero_copy_only=False)[found.text], found.hashes()
            order = np.lexsort((hashes, found.key))
            found, hashes, doc = found.where(order), hashes[order], doc[order]
            if not len(hashes):
                continue
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            low, high = np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)
            found, hashes = found.where(first), hashes[first]
            data, size = found.bytes()
            bucket = bucket_of(found.key, n)
            rows = bucket_rows(bucket, key=found.key, hashes=hashes, size=size.astype("u1"), low=low, high=high)
            by_bucket = np.split(data, np.cumsum(size)[np.flatnonzero(bucket[1:] != bucket[:-1])])
            yield rows.append_column("data", pa.array([x.tobytes() for x in by_bucket], pa.binary()))

    def merge(table: pa.Table) -> pa.Table:
        kinds = {"key": "<u8", "hashes": "<u8", "size": "u1", "data": "u1", "low": "<i8", "high": "<i8"}
        arrays = {name: joined_array(table, name, kind) for name, kind in kinds.items()}
        merged = merge_segments(**arrays | {"size": arrays["size"].astype(np.int64)})
        return pa.table({"bucket": [table["bucket"][0].as_py()],
                         **{name: [store_array(folder, name, x)] for name, x in zip(FILES, merged)}})

    texts.where("doc_id IS NOT NULL").mapInArrow(
        segments, "bucket BIGINT, key BINARY, hashes BINARY, size BINARY, low BINARY, high BINARY, data BINARY"
    ).groupBy("bucket").applyInArrow(
        merge, "bucket BIGINT, " + ", ".join(f"{name} STRING" for name in FILES)).write.parquet(f"{folder}/segments")
    rows = {row["bucket"]: row.asDict() for row in spark.read.parquet(f"{folder}/segments").collect()}  # a row per bucket
    return [rows.get(k, {}) for k in range(n)]


def repeated_bytes(texts: list[bytes], doc: np.ndarray, shards: list[dict[str, np.ndarray]]) -> np.ndarray:
    """Which bytes of the texts, put one after another, an earlier document has in a repeated string."""
    found = cut_segments(texts)
    cover = np.zeros(len(found.data) + 1, np.int64)
    if len(found.key):
        found = found.where(np.argsort(found.key, kind="stable"))
        hashes, cuts = found.hashes(), np.searchsorted(bucket_of(found.key, len(shards)), np.arange(len(shards) + 1))
        for shard, a, b in zip(shards, cuts[:-1], cuts[1:]):
            rows = a + np.argsort(hashes[a:b])
            place, known = look_up(shard["hashes"], hashes[rows])
            rows, place = rows[known], place[known]
            count = np.asarray(shard["runs"][place])
            run = np.arange(int(count.sum())) + np.repeat(shard["first_run"][place] - (np.cumsum(count) - count), count)
            windows, holder = np.asarray(shard["run_windows"][run]), np.asarray(shard["run_holder"][run])
            # Each run starts after the windows of the runs before it in its segment.
            before = np.cumsum(windows) - windows
            before -= np.repeat(before[np.cumsum(count) - count], count) if len(run) else 0
            start = np.repeat(found.start[rows], count) + before
            earlier = holder < np.repeat(doc[found.text[rows]], count)
            np.add.at(cover, start[earlier], 1)
            np.add.at(cover, start[earlier] + windows[earlier] + LENGTH - 1, -1)
    return np.cumsum(cover)[:-1] > 0


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Of the bytes to remove, those of UTF-8 characters that go as a whole."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(first):
        return gone
    first[0] = 0
    return np.repeat(np.minimum.reduceat(gone, first), np.diff(np.append(first, len(data))))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", characters: bool = False,
                   carry: bool = False) -> DataFrame:
    """Each document's remaining bytes (``kept_text``), with ``n_bytes``, ``n_removed`` and ``n_spans`` removed runs.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document with a
    smaller id, judged on the input. Null texts are empty; shorter texts are left as they are, and
    so are rows with a null id. Repeated rows of one id do not count as earlier than each other.
    With ``characters``, a character stays unless all its bytes go, so that the rest is valid
    UTF-8; ``carry`` adds the input rows (see ``rows_of``).
    """
    texts = texts_of(docs, id_col, text_col, carry)
    kept = [name for name in texts.columns if name != "text"]
    repeats = find_repeats(texts.select("doc_id", "text"), scratch_path(docs.sparkSession, "repeated-passages"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = [{name: map_array(shard.get(name), kind) for name, kind in FILES.items()} for shard in repeats]
        for part in slices(batches):
            values, ids = part.column("text").to_pylist(), part.column("doc_id").fill_null(-2**63)
            gone = repeated_bytes(values, ids.to_numpy(), shards)
            if characters and gone.any():
                gone = whole_characters(np.frombuffer(b"".join(values), np.uint8), gone)
            out, start = {"kept_text": [], "n_bytes": [], "n_removed": [], "n_spans": []}, 0
            for value in values:
                own = gone[start:start + len(value)]
                start += len(value)
                removed = int(own.sum())
                out["kept_text"].append(np.frombuffer(value, np.uint8)[~own].tobytes() if removed else value)
                out["n_bytes"].append(len(value))
                out["n_removed"].append(removed)
                out["n_spans"].append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), *map(pa.array, out.values())], names=[*kept, *out])

    new = StructType.fromDDL("kept_text BINARY, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT")
    return texts.mapInArrow(cut, StructType([*texts.select(*kept).schema, *new]))


def removal_digests(docs: DataFrame) -> DataFrame:
    """What was removed from each document, and the SHA-256 of the rest."""
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
