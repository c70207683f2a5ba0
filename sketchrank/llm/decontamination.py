"""Finds benchmark questions in a corpus, also where their numbers, names or units were changed.

Texts are reduced to templates: numbers, units and names within sentences become
placeholders. Names are told by their capitals, so a second template keeps them as plain
words: it meets copies in other capitals. Windows of both templates are hashed and joined
with those of the benchmark. For each copy found this way, the words behind the placeholders
are compared: a question with new parameters replaces each old value by the same new one
throughout. A copy with enough unchanged windows needs no such check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Template words per window, and how many of them must be plain words for others to stand behind the placeholders.
WINDOW_WORDS, PLAIN_WORDS = 8, 5
#: A leak shares so many consecutive words, or half of the item's windows if it is shorter.
LEAST_SHARED_WORDS = 13
#: Documents are searched by parts of windows: every third part of six words, one of which lies in any window of eight.
PART_WORDS, STRIDE = 6, 3
#: Benchmarks with at most so many bytes of text are sent to all executors; larger ones are shuffled.
BROADCAST_BYTES = 16 << 20

#: Numbers the copies of an item in a document from zero on; this one stands for the whole document.
WHOLE = -1

#: Stand for numbers, names and units. No other word is like them, as every word with a digit counts as a number.
NUMBER, NAME, UNIT = PLACEHOLDERS = "0", "1", "2"
UNITS = ("mm|cm|m|km|mg|g|kg|ml|l|s|ms|min|h|mph|kmh|hours?|minutes?|seconds?|days?|weeks?|months?|years?|meters?|metres?|"
         "kilometers?|kilometres?|miles?|feet|inches|grams?|kilograms?|pounds?|liters?|litres?|dollars?|euros?|cents?|percent|"
         "degrees?|watts?|volts?")
#: Stands before each name while a text is taken apart.
MARK = "\x01"


def marked_words(text: Column) -> Column:
    """``text`` in lower case without punctuation, with single spaces and a mark before each name within a sentence."""
    text = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit("")), r"\x20(?=\p{Lu})(?<=[\p{L}\p{N},;:]\x20)", " " + MARK)
    text = F.regexp_replace(F.lower(text), rf"[^a-z\x20\p{{L}}\p{{N}}{MARK}\x09-\x0D]+", "")
    return F.btrim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def with_templates(texts: DataFrame, key: str) -> DataFrame:
    """Three arrays for each text, word for word: its ``words``, and these with placeholders.

    ``numbered`` has them for numbers and units only, and so depends on the words alone;
    ``named`` has them for names too.
    """
    words = lambda name: F.split(F.replace(F.col(name), F.lit(MARK), F.lit("")), " ")
    numbers = F.regexp_replace("marked", r"(?<!\S)[^\x20\d]*+\d\S*+", NUMBER)
    return (texts.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
            .select(key, marked_words(F.col("text")).alias("marked"))
            .select(key, "marked", F.regexp_replace(numbers, rf"{NUMBER}\x20{MARK}?(?:{UNITS})(?!\S)", f"{NUMBER} {UNIT}").alias("values"))
            .select(key, words("marked").alias("words"), words("values").alias("numbered"),
                    F.split(F.regexp_replace("values", rf"{MARK}\S*+", NAME), " ").alias("named")))


def window_starts(words: Column, length: int | Column, stride: int = 1) -> Column:
    """One-based starts of the windows of ``length`` in an array of words (none if it is shorter than one)."""
    last = F.size(words) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(stride))).otherwise(F.array().cast("array<int>"))


def window_hashes(words: str, length: int, stride: int = 1) -> Column:
    return F.transform(window_starts(F.col(words), length, stride), lambda i: F.xxhash64(F.slice(words, i, length)))


def has_plain_words(template: Column) -> Column:
    """Whether a window has enough plain words for others to stand behind its placeholders."""
    return F.size(F.filter(template, lambda word: ~word.isin(*PLACEHOLDERS))) >= PLAIN_WORDS


def all_windows(texts: DataFrame, key: str, lengths: Column) -> DataFrame:
    """Every window of the ``lengths`` (an array) in each text: its ``start``, ``words`` and ``template`` of either kind.

    The ``window`` hash is that of the template where it is ``open`` to other values: at full
    length and with enough plain words. Others must be met word for word.
    """
    length = F.col("length")
    named = lambda i: F.slice("named", i, length)
    numbered = lambda i: F.slice("numbered", i, length)
    windows = F.transform(window_starts(F.col("words"), length), lambda i: F.struct(
        i.alias("start"), F.slice("words", i, length).alias("words"),
        F.array_distinct(F.array(numbered(i), F.when(has_plain_words(named(i)), named(i)).otherwise(numbered(i)))).alias("templates")))
    return (with_templates(texts, key).select("*", F.explode(lengths).alias("length")).select(key, F.explode(windows).alias("w"))
            .select(key, "w.start", "w.words", F.explode("w.templates").alias("template"))
            .withColumn("open", (F.size("words") == WINDOW_WORDS) & has_plain_words(F.col("template")))
            .withColumn("window", F.when(F.col("open"), F.xxhash64("template")).otherwise(F.xxhash64("words"))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the benchmark item or a variant of it.

    ``shared_windows`` counts the item's windows found, ``slots`` the distinct values behind
    its placeholders there, and ``changed_slots`` those that the document replaces, all in the
    closest copy if there are several. Null
    texts and ids are never part of a leak; items shorter than a window are found word for
    word. Repeated rows give one pair, and empty tables an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).dropna()
    benchmark = benchmark.select("item_id", F.col("text").cast("string").alias("text")).dropna()
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = F.broadcast if size <= BROADCAST_BYTES else (lambda df: df)

    items = all_windows(benchmark, "item_id", F.array(F.least(F.size("words"), F.lit(WINDOW_WORDS))))
    lengths = [WINDOW_WORDS, *(row[0] for row in items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW_WORDS).distinct().collect())]
    parts = F.when(F.size("words") < WINDOW_WORDS, F.array("window")).otherwise(window_hashes("template", PART_WORDS))
    looked_up = with_templates(docs, "doc_id").select("doc_id", F.explode(F.array_distinct(F.concat(
        window_hashes("numbered", PART_WORDS, STRIDE), window_hashes("named", PART_WORDS, STRIDE),
        *(window_hashes("words", length) for length in lengths[1:])))).alias("part"))
    suspects = looked_up.join(sent(items.select(F.explode(parts).alias("part")).distinct()), "part", "left_semi").select("doc_id").distinct()

    slots = F.filter(
        F.transform("template", lambda word, k: F.when(word.isin(*PLACEHOLDERS), F.struct(
            F.get("item_words", k).alias("old"), F.get("words", k).alias("new")))),
        lambda slot: slot.isNotNull())
    shared = (all_windows(docs.join(suspects, "doc_id", "left_semi"), "doc_id", F.array(*map(F.lit, lengths)))
              .join(sent(items.select("item_id", "window", F.col("start").alias("item_start"),
                                      F.col("words").alias("item_words"))), "window")
              .select("doc_id", "item_id", "item_start", (F.col("start") - F.col("item_start")).alias("shift"), "open",
                      (F.col("words") == F.col("item_words")).alias("same"), slots.alias("slots")))
    # Windows of one copy lie about as far from each other as in the item; each copy is judged alone, and the document as a whole.
    merged = lambda name: F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
    sizes = items.groupBy("item_id").agg(F.count_distinct("start").alias("item_windows"),
                                           F.count_distinct(F.when(F.col("open"), F.col("start"))).alias("open_windows"))
    along = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(along) > (F.col("item_windows") + WINDOW_WORDS) / 2
    copies = (shared.groupBy("doc_id", "item_id", "shift")
              .agg(F.collect_set("item_start").alias("found"), F.collect_set(F.when(F.col("same"), F.col("item_start"))).alias("unchanged"),
                   F.collect_set(F.when(F.col("open"), F.col("item_start"))).alias("alike"),
                   F.array_distinct(F.flatten(F.collect_set("slots"))).alias("pairs"))
              .join(sent(sizes), "item_id").withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("copy", F.sum("apart").over(along)).withColumn("copy", F.explode(F.array("copy", F.lit(WHOLE))))
              .groupBy("doc_id", "item_id", "item_windows", "open_windows", "copy")
              .agg(*map(merged, ("found", "unchanged", "alike", "pairs")))
              .select("doc_id", "item_id", "item_windows", "open_windows", F.size("found").alias("shared_windows"),
                      F.size("unchanged").alias("unchanged"), F.size("alike").alias("alike"),
                      F.size(F.array_distinct(F.transform("pairs", lambda pair: pair["old"]))).alias("slots"),
                      F.size("pairs").alias("replacements"),
                      F.size(F.filter("pairs", lambda pair: pair["old"] != pair["new"])).alias("changed_slots")))
    enough = lambda of: F.least(F.lit(LEAST_SHARED_WORDS - WINDOW_WORDS + 1), F.ceil(F.col(of) / 2))
    consistent = 4 * (F.col("replacements") - F.col("slots")) <= F.col("slots")  # few values with two replacements
    closest = F.max_by(F.struct("shared_windows", "slots", "changed_slots"), F.struct("shared_windows", -F.col("changed_slots")))
    return (copies.where((F.col("unchanged") >= enough("item_windows"))
                         | (F.col("alike") > 0) & (F.col("alike") >= enough("open_windows")) & consistent)
            .groupBy("doc_id", "item_id").agg(closest.alias("copy"))
            .select("doc_id", "item_id", F.col("copy.shared_windows").cast("bigint").alias("shared_windows"), "copy.slots", "copy.changed_slots"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) that hold no benchmark item."""
    leaking = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaking, docs["doc_id"] == leaking["leaking_id"], "left_anti")
