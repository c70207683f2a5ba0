"""Web archives in the Zstandard form of WARC: written from pages, and read back.

An archive starts with a skippable frame that holds a compression dictionary, followed by
one Zstandard frame per record, so that any record can be decoded on its own. Of pages with
the same payload only one is stored as a response; the others are revisit records, which
keep the headers and refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.config import scratch_path
from sketchrank.llm import files
from sketchrank.llm.texts import slices

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: The dictionary is made from the first bytes of so many pages at most.
DICTIONARY_PAGES, DICTIONARY_PAGE_BYTES, DICTIONARY_BYTES = 400, 16_384, 65_536

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:x-page:%s>"

RECORD_COLUMNS = ("page_id BIGINT, target_uri STRING, record_type STRING, refers_to BIGINT, "
                  "payload_digest STRING, payload_bytes BIGINT, payload BINARY")


def make_dictionary(pages: DataFrame) -> bytes:
    """A dictionary for ``pages`` (column ``payload``) from a bounded sample of them.

    Pages too few or too short to train on are joined into a plain-content dictionary.
    """
    rows = pages.select(F.substring("payload", 1, DICTIONARY_PAGE_BYTES)).limit(DICTIONARY_PAGES).collect()
    samples = [bytes(row[0]) for row in rows if row[0]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"<html></html>"


def with_first_pages(pages: DataFrame, min_bytes: int, folder: str) -> DataFrame:
    """Add ``refers_to``: the smallest page id with an equal payload, if that is another page."""
    digests = pages.select("page_id", F.octet_length("payload").alias("size"), "digest")
    (digests.where(F.col("size") >= min_bytes).groupBy("digest")
     .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
     .where("copies > 1").select("digest", "first_id").write.parquet(f"{folder}/copies"))
    copies = pages.sparkSession.read.parquet(f"{folder}/copies")  # stored, so that a hot payload's pages can be split
    other = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return pages.join(copies, "digest", "left").withColumn("refers_to", F.when(other, F.col("first_id")))


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the payload's length and digest but not its bytes."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {RECORD_ID % ('' if page_id is None else page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {RECORD_ID % refers_to}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; return the stored list of files.

    A null html is an empty payload, and empty payloads are copies of each other. A page with
    a null id is never referred to; repeated rows of one page are all responses or all
    revisits. An empty table gives no files.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    dictionary = make_dictionary(pages)
    written = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, records = None, 0
        for part in slices(batches, "payload"):
            if out is None:
                path, out = files.create(folder, ".warc.zst")
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                compress = zstandard.ZstdCompressor(
                    level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
            for row in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to"))):
                out.write(compress(format_record(*row, written)))
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "records": [records]})

    rows = with_first_pages(pages, min_bytes, folder).select("page_id", "url", "payload", "refers_to")
    rows.mapInArrow(write, "file STRING, records BIGINT").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def frames(file) -> Iterator[bytes]:
    """The decoded records of an archive, one per frame, with the dictionary it starts with."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    rest = b""
    while True:
        frame, record = decoder.decompressobj(), []
        while not frame.eof:
            rest = rest or file.read(1 << 16)
            if not rest:
                if record:
                    raise ValueError("the archive ends within a record")
                return
            record.append(frame.decompress(rest))
            rest = frame.unused_data
        yield b"".join(record)


def parse_headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of one record; a ValueError tells what is wrong with its headers or lengths."""
    head, found, block = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not found or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    fields = parse_headers(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"a record lacks {sorted(missing)}")
    if len(block) != int(fields["content-length"]) + 4 or block[-4:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block is not as long as its header says")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    full = int(parse_headers(http)["content-length"])
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response":
        if len(payload) != full or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{fields['warc-record-id']}: the payload does not fit its length or digest")
    number = lambda name: int(text) if (text := re.sub(r"\D", "", fields.get(name, ""))) else None
    return {"page_id": number("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"], "refers_to": number("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": full, "payload": payload}


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in column ``file``, checked for valid headers and lengths."""
    names = [column.split()[0] for column in RECORD_COLUMNS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                rows, held = [], 0
                for record in frames(files.open_file(path)):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"BIGINT": pa.int64(), "STRING": pa.string(), "BINARY": pa.binary()}
    schema = pa.schema([(name, kinds[column.split()[1]]) for name, column in zip(names, RECORD_COLUMNS.split(", "))])
    width = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("file").repartition(width).mapInArrow(read, RECORD_COLUMNS)


def archived_pages(spark: SparkSession, pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page is kept."""
    archives = write_archives(pages, scratch_path(spark, "archives"), min_bytes)
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
