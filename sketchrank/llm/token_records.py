"""Token ids of a corpus as length-delimited binary records with a separate offset index.

A file holds one record per document. A record is framed as

    length of the data       8 bytes, little-endian
    masked CRC-32 of those   4 bytes
    data: width, then ids    1 byte (2 or 4), then little-endian unsigned integers
    masked CRC-32 of data    4 bytes

A mask rotates a checksum and adds a constant, so that data which itself holds checksums
is still guarded well. The index (Parquet) gives every document's file and offset: read in
order it streams the files, and shuffled it serves random access for training.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sketchrank.config import scratch_path
from sketchrank.llm import files
from sketchrank.llm.texts import slices, texts_of

#: Words whose ids a worker remembers.
CACHED_WORDS = 1_000_000
#: Marks that often follow a word.
MARKS = ".,;:!?&"

INDEX_COLUMNS = "file STRING, offset BIGINT, doc_id BIGINT, first_token BIGINT, n_tokens BIGINT"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray, width: int) -> bytes:
    data = bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def read_frame(file, offset: int) -> np.ndarray:
    """Ids of the record at ``offset``; a ValueError says which checksum does not fit."""
    file.seek(offset)
    head = file.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError(f"damaged record length at byte {offset}")
    size = struct.unpack("<Q", head[:8])[0]
    body = file.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_crc(body[:size]):
        raise ValueError(f"damaged record data at byte {offset}")
    return np.frombuffer(body, f"<u{body[0]}", offset=1, count=(size - 1) // body[0])


class TextEncoder:
    """Encodes texts with the ``tokenizers`` library, asking it for each distinct word once.

    A byte-level vocabulary without a normalizer never joins a space to what stands before
    it, so a text can be cut before single spaces. Texts with a space after other white
    space, and all texts of other vocabularies, go to the library whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (parts.get("normalizer") is None and before.get("type") == "ByteLevel"
                        and before.get("use_regex", True) and not before.get("add_prefix_space"))
        self.spaced = np.array([(self.library.id_to_token(k) or "").startswith("\u0120")  # how such vocabularies write a space
                                for k in range(self.library.get_vocab_size())])
        self.known: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def after_spaces(self, words: list[str]) -> list[bytes]:
        """Ids of each word after a space, from one text of all words: only their first tokens start with a space."""
        ids = np.frombuffer(b"".join(self.whole([" " + " ".join(words)])), np.uint32)
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) != len(words):  # the vocabulary has tokens of its own with spaces
            return self.whole([" " + word for word in words])
        data, cuts = ids.tobytes(), (4 * np.append(starts, len(ids))).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def learn(self, words: list[str]) -> list[bytes]:
        """Ids of new words after a space; none for those that end in white space, which may belong to what follows.

        Such vocabularies cut between a letter or digit and a mark, so words that differ only in
        the marks at their end are encoded once.
        """
        stems = [word.rstrip(MARKS) for word in words]
        stems = [stem if stem[-1:].isalnum() else word for stem, word in zip(stems, words)]
        new = [stem for stem in dict.fromkeys(stems) if stem not in self.known and stem and not stem[-1].isspace()]
        if new:
            self.known.update(zip(new, self.after_spaces(new)))
        tails = {word[len(stem):] for stem, word in zip(stems, words)}
        tails = dict(zip(tails, self.whole(list(tails))))
        found = [self.known.get(stem, b"") + tails[word[len(stem):]] for stem, word in zip(stems, words)]
        self.known.update(zip(words, found))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers."""
        if not self.by_word or not texts:
            return self.whole(texts)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded = split.flatten().dictionary_encode()
        words, places, first = coded.dictionary.to_numpy(False).tolist(), coded.indices.to_numpy(), split.offsets.to_numpy()[:-1]
        known = list(map(self.known.get, words))
        new = [k for k, found in enumerate(known) if found is None]
        for k, found in zip(new, self.learn([words[k] for k in new])):
            known[k] = found
        odd = np.fromiter(map(len, known), np.int64, len(known)) == 0
        ids, size = np.frombuffer(b"".join(known), np.uint32), np.fromiter(map(len, known), np.int64, len(known)) // 4
        # Put the words' ids one after another; first words have no space before them.
        count = size[places]
        count[first] = 0
        end = np.cumsum(count)
        shift = (np.cumsum(size) - size)[places] - (end - count)
        data = ids[np.arange(end[-1]) + np.repeat(shift, count)].tobytes()
        cuts = (4 * np.append(end[first], end[-1])).tolist()
        heads = [text.partition(" ")[0] for text in texts]
        out = [head + data[a:b] for head, a, b in zip(self.whole(heads), cuts, cuts[1:])]
        whole = odd[places]
        whole[first] = [head[-1:].isspace() for head in heads]
        left = np.flatnonzero(np.logical_or.reduceat(whole, first)).tolist()
        for k, found in zip(left, self.whole([texts[k] for k in left])):
            out[k] = found
        return out


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)  # a worker keeps the words it knows from task to task


def write_records(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the records of all documents in ascending id order; return the stored index.

    Every document ends with ``end_id``, so a null or empty text gives one id. Rows with a
    null id come first, and repeated rows each get their record. ``first_token`` counts the
    ids before a document in its file. An empty table gives an empty index and no files.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = _encoder(definition.value), None
        end = np.array([end_id], np.uint32).tobytes()
        offset = first = 0
        for part in slices(batches):
            if out is None:
                path, out = files.create(folder, ".records")
            ids = encoder.encode([x.decode("utf-8", "replace") for x in part.column("text").to_pylist()])
            offsets, firsts, counts = [], [], []
            for doc in ids:
                tokens = np.frombuffer(doc + end, np.uint32)
                record = frame(tokens, encoder.width)
                out.write(record)
                offsets.append(offset)
                firsts.append(first)
                counts.append(len(tokens))
                offset += len(record)
                first += len(tokens)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(ids)), pa.array(offsets), part.column("doc_id"), pa.array(firsts),
                 pa.array(counts)], names=["file", "offset", "doc_id", "first_token", "n_tokens"])
        if out is not None:
            out.close()

    ordered = texts_of(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX_COLUMNS).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The index rows with their ids (``token_ids``: binary, little-endian unsigned 32-bit).

    Any part of an index will do, in any order; each row is looked up by its offset and
    both checksums of its record are verified.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part, ids = batch.slice(start, 1000), []
                for name, offset in zip(part.column("file").to_pylist(), part.column("offset").to_pylist()):
                    if name != path:
                        path, file = name, files.open_file(name)
                    ids.append(read_frame(file, offset).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())],
                                                 names=[*part.schema.names, "token_ids"])

    columns = index.select("file", "offset", "doc_id", "first_token", "n_tokens")
    return columns.mapInArrow(read, f"{INDEX_COLUMNS}, token_ids BINARY")


def with_starts(rows: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Add ``start``: the ids of all documents before this one, over all files of ``index`` (``rows`` unless given) in id order.

    ``rows`` has ``file`` and ``first_token``. One row per file is ordered in a single task and
    sent to all others; a file holds a partition of the corpus, so these are few.
    """
    totals = (index or rows).groupBy("file").agg(F.min("doc_id").alias("least"), F.count("doc_id").alias("n_ids"),
                                       F.sum("n_tokens").alias("held"))
    before = Window.orderBy(F.col("n_ids") > 0, "least", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("file_start"))
    return rows.join(F.broadcast(starts), "file").withColumn("start", F.col("file_start") + F.col("first_token"))


def record_digests(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus as records, read them back, and give each document's place and checksum."""
    index = write_records(docs, scratch_path(spark, "token-records"), tokenizer_path)
    digests = read_records(index).select(
        "file", "doc_id", "first_token", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
    return with_starts(digests, index).select("doc_id", "start", "n_tokens", "ids_crc32")
