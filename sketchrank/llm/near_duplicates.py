"""Near-duplicate documents by word shingles: fast similarity sketches, banding, exact checks.

A sketch has a fixed number of coordinates. In each round every shingle is hashed into one
of them, and a coordinate keeps its smallest value of the earliest round that reached it.
Rounds go on until all are filled; the last rounds visit the coordinates one by one, so none
can stay empty. Long documents are done after a round or two, and as every coordinate draws
on the whole set, the share of equal coordinates is concentrated around the similarity.

Bands of coordinates then propose pairs, and the full shingle sets confirm them. Within the
documents of a band only the smallest is compared with all others. Where that leaves members
in different components, the rest are compared in blocks by their sketches, so no pair in
question is skipped and none is listed just for being in the same band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.config import scratch_path
from sketchrank.llm.components import connected_components
from sketchrank.llm.packed import id_filter, rows_with_ids
from sketchrank.llm.texts import hash_windows, hash_words, map_texts, mix, texts_of

SHINGLE_WORDS = 5
#: Documents are linked if the intersection of their sets is at least this percentage of the union.
SIMILAR_PERCENT = 75
#: 32 bands of 4 coordinates miss a pair of similarity 0.75 with a chance of 5 in a million.
BANDS, BAND_SIZE = 32, 4
COORDINATES = BANDS * BAND_SIZE
#: Bands that propose each document's first candidate.
FIRST_BANDS = 4
#: Sketches with fewer equal coordinates are not compared in full: six standard deviations below 0.75.
LEAST_EQUAL = 64
#: Members of a band are compared in blocks of about this many.
BLOCK = 1024


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, an empty one has none."""
    words, counts = hash_words(texts)
    ends, sets = np.cumsum(counts), []
    for end, count in zip(ends.tolist(), counts.tolist()):
        own = words[end - count:end]
        found = np.sort(hash_windows(own, min(SHINGLE_WORDS, count)) + np.uint64(min(SHINGLE_WORDS, count))
                        if count else own)
        sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])] if count else found)
    return sets


def sketch_sets(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` values for each non-empty set."""
    empty = np.uint64(2**64 - 1)
    values = np.full(len(sets) * COORDINATES, empty)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    for step in range(2 * COORDINATES):
        if not len(items):
            break
        drawn = mix(items + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = (drawn & np.uint64(COORDINATES - 1)).astype(np.int64) if step < COORDINATES else step - COORDINATES
        np.minimum.at(values, row * COORDINATES + place, np.uint64(step << 54) | drawn >> np.uint64(10))
        open_rows = (values.reshape(-1, COORDINATES) == empty).any(1)
        left = open_rows[row]
        items, row = items[left], row[left]
    return values.reshape(-1, COORDINATES)


def describe_texts(texts: list[bytes]) -> dict[str, list]:
    """Set size, order-free digest of the set, band keys and shortened sketch of each text."""
    sets = shingle_sets(texts)
    sketches = sketch_sets(sets)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for k in range(BAND_SIZE):
        keys = mix(keys * np.uint64(3) + sketches[:, k::BAND_SIZE])
    short = (sketches & np.uint64(0xFFFF)).astype(np.uint16)
    digest = lambda x: np.array([mix(x).sum(), mix(x ^ np.uint64(0x5555)).sum(), len(x)], np.uint64).tobytes()
    return {"n_shingles": [len(x) for x in sets], "digest": [digest(x) for x in sets],
            "bands": list(keys.view(np.int64)), "sketch": [x.tobytes() for x in short]}


def stored_sets(ids: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and ``shingles`` (sorted hashes) of the documents named in ``ids``."""
    sets = map_texts(texts, lambda: lambda batch: {"shingles": [np.sort(x.view(np.int64)) for x in shingle_sets(batch)]},
                     "shingles ARRAY<BIGINT>", id_filter(ids, f"{folder}-ids"))
    sets.dropDuplicates(["doc_id"]).write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def confirm(pairs: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    sets = stored_sets(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), texts, folder)
    joined = (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
              .withColumn("both", F.size(F.array_intersect("left", "right"))))
    either = F.size("left") + F.size("right") - F.col("both")
    return joined.where(100 * F.col("both") >= SIMILAR_PERCENT * either).select("a", "b").distinct()


def apart_in_bands(placed: DataFrame, n_bands: int) -> DataFrame:
    """Each document (``a``) with the smallest one (``b``) of every band where their components differ.

    ``placed`` has doc_id, component and bands, of which the first ``n_bands`` are looked at.
    """
    members = placed.select("doc_id", "component", F.explode(F.slice("bands", 1, n_bands)).alias("key"))
    mixed = (members.groupBy("key").agg(F.min("doc_id").alias("b"), F.min_by("component", "doc_id").alias("of"),
                                        F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("key", "b", "of"))
    return members.join(mixed, "key").where("component <> of").select(F.col("doc_id").alias("a"), "b")


def _with_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """``docs`` with their ``component``, their own id if they are linked with nothing."""
    return (docs.join(components, F.col("doc_id") == F.col("node"), "left")
            .withColumn("component", F.coalesce("component", "doc_id")).drop("node"))


def linked_in_blocks(members: DataFrame, sketches: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Similar pairs (``a``, ``b``) of band members that are still in different components.

    ``members`` has key, doc_id and component, ``sketches`` doc_id, bands and sketch. Members outside
    a band's largest component are compared with all others, block by block: by sketch, then by their
    full sets, so that only true links leave a task, however many members look nearly similar enough.
    Two members of several bands meet in all of them, but are compared in the first only. A member is
    copied once for every block of those outside, and each of these once for every block of members.
    """
    bands = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members.join(bands.where("low <> high").select("key"), "key").write.parquet(f"{folder}-members")
    members = texts.sparkSession.read.parquet(f"{folder}-members")
    bands = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                       F.mode("component", True).alias("largest"))  # the same one each time it is worked out
    members = members.join(bands, "key")
    outside = members.where("component <> largest").groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("asking_blocks"))
    members = members.join(outside, "key")
    sets = stored_sets(members.select("doc_id").distinct(), texts, folder)
    mixed = members.join(sketches.join(sets, "doc_id"), "doc_id")
    own = lambda blocks: F.pmod(F.hash("doc_id"), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    columns = ["key", "block", "asking_block", "asks", "doc_id", "component", "bands", "sketch", "shingles"]
    asked = mixed.withColumn("block", own("blocks")).withColumn("asking_block", every("asking_blocks")).withColumn("asks", F.lit(False))
    asking = (mixed.where("component <> largest").withColumn("asking_block", own("asking_blocks")).withColumn("block", every("blocks"))
              .withColumn("asks", F.lit(True)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            parts = [part for part in (held, batch) if part is not None and part.num_rows]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            group = np.stack([table[c].to_numpy() for c in columns[:3]])
            cuts = np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1
            cuts = np.concatenate([[0], cuts, [table.num_rows]] if batch is None else [[0], cuts])
            for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                yield _links(table.slice(start, stop - start).combine_chunks())
            rest = table.slice(int(cuts[-1])).combine_chunks().to_batches()
            held = rest[0] if rest else None

    return (asked.select(columns).union(asking.select(columns)).repartition(*columns[:3])
            .sortWithinPartitions(*columns[:3]).mapInArrow(compare, "a BIGINT, b BIGINT").distinct())


def _links(block: pa.Table) -> pa.RecordBatch:
    """Links between the asking and the other rows of one block."""
    asks, doc, component = (block[c].to_numpy() for c in ("asks", "doc_id", "component"))
    key, bands = block["key"][0].as_py(), pc.list_flatten(block["bands"]).to_numpy().reshape(-1, BANDS)
    sketch = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint16).reshape(-1, COORDINATES)
    size, others = pc.list_value_length(block["shingles"]).to_numpy(), np.flatnonzero(~asks)
    candidates = {}
    for i in np.flatnonzero(asks).tolist():
        alike = others[component[others] != component[i]]
        alike = alike[(100 * np.minimum(size[alike], size[i]) >= SIMILAR_PERCENT * np.maximum(size[alike], size[i]))]
        alike = alike[bands[i, (bands[alike] == bands[i]).argmax(1)] == key]
        alike = alike[(sketch[alike] == sketch[i]).sum(1) >= LEAST_EQUAL]
        if len(alike):
            candidates[i] = alike
    found = [np.zeros((2, 0), np.int64)]
    if candidates:
        # Numbered shingles make it a matter of marking those of one set and counting marks in the others.
        needed = np.unique(np.concatenate([np.array(list(candidates)), *candidates.values()]))
        values, numbers = np.unique(pc.list_flatten(block["shingles"].take(pa.array(needed))).to_numpy(), return_inverse=True)
        sets, marked = dict(zip(needed.tolist(), np.split(numbers, np.cumsum(size[needed])[:-1]))), np.zeros(len(values), bool)
        for i, alike in candidates.items():
            marked[sets[i]] = True
            both = np.array([np.count_nonzero(marked[sets[k]]) for k in alike.tolist()])
            marked[sets[i]] = False
            alike = alike[100 * both >= SIMILAR_PERCENT * (size[alike] + size[i] - both)]
            found.append(np.stack([np.minimum(doc[alike], doc[i]), np.maximum(doc[alike], doc[i])]))
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def find_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest linked id) and ``kept`` for each document.

    Documents without words are linked with nothing and kept, as are rows with a null id,
    whose component is null. Repeated rows of an id count as one document and give equal rows.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = texts_of(docs, id_col, text_col)
    described = stored(map_texts(texts, lambda: describe_texts, "n_shingles BIGINT, digest BINARY, "
                                 "bands ARRAY<BIGINT>, sketch BINARY"), "described")
    # Documents with equal sets are represented by the first of them.
    filled = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "firsts")
    chosen = stored(rows_with_ids(filled.select("doc_id", "bands", "sketch"), firsts.select(F.col("first_id").alias("doc_id")),
                                  f"{folder}/first-ids"), "chosen")
    # First one candidate of each document, from a few bands; the others only where that has not connected them.
    found = apart_in_bands(chosen.withColumn("component", F.col("doc_id")), FIRST_BANDS)
    nearest = stored(found.groupBy("a").agg(F.min("b").alias("b")), "nearest")
    links = stored(confirm(nearest, texts, f"{folder}/nearest-sets"), "nearest-links")
    placed = _with_component(chosen, connected_components(links))
    apart = stored(apart_in_bands(placed, BANDS).distinct().join(nearest, ["a", "b"], "left_anti"), "apart")
    links = stored(links.union(confirm(apart, texts, f"{folder}/apart-sets")), "links")
    components = connected_components(links)

    members = _with_component(chosen, components).select("doc_id", "component", F.explode("bands").alias("key"))
    rest = stored(linked_in_blocks(members, chosen, texts, f"{folder}/rest-sets"), "rest")
    if not rest.isEmpty():
        components = connected_components(links.union(rest))

    named = stored(firsts.join(components, F.col("first_id") == F.col("node"), "left")
                   .select("digest", F.coalesce("component", "first_id").alias("component_id")), "named")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return (described.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) without all but one document of each group."""
    dropped = find_components(docs).where("NOT kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
