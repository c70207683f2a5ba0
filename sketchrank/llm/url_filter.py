"""Exact URL allow and block lists as cascades of Bloom filters, without joins.

A single Bloom filter mistakes some unlisted keys for listed ones. Here the keys that can
be asked for are known: every pair of host suffix and path start that the corpus has. So a
second filter stores exactly the mistaken keys, a third the listed keys that the second
mistakes, and so on until none is left. The filters hold a few bits per listed key and are
constants in the query, which then decides each URL in one pass over the table.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.config import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for a host, its subdomains, and paths starting with a given one."""

    action: str
    pattern: str


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, path_lengths: Iterable[int]) -> Column:
    """Every rule that could fit: each host suffix with each start of the path of a length in use."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths))),
                      lambda start: start.isNotNull())
    return F.flatten(F.transform(suffixes, lambda suffix: F.transform(starts, lambda start: F.concat(suffix, start))))


@dataclass(frozen=True)
class BloomLevel:
    """One filter of a cascade: ``words`` hold ``64 * len(words)`` bits, of which a key sets ``hashes``."""

    seed: int
    hashes: int
    words: list[int]

    def might_contain(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        found = F.lit(True)
        for bit in bit_positions(key, self.seed, self.hashes, 64 * len(self.words)):
            word = F.get(words, F.shiftright(bit, 6).cast("int"))
            found = found & (F.getbit(word, F.pmod(bit, F.lit(64)).cast("int")) == 1)
        return found


def bit_positions(key: Column, seed: int, hashes: int, n_bits: int) -> list[Column]:
    first, step = F.xxhash64(F.lit(seed), key), F.xxhash64(F.lit(seed + 1), key)
    return [F.pmod(F.pmod(first, F.lit(n_bits)) + F.lit(k) * F.pmod(step, F.lit(n_bits)), F.lit(n_bits))
            for k in range(hashes)]


def build_level(keys: DataFrame, n_keys: int, n_others: int, seed: int) -> BloomLevel:
    """A filter of ``keys`` that mistakes about half as many other keys as it holds."""
    rate = min(0.1, 0.5 * n_keys / max(1, n_others))
    n_words = max(1, math.ceil(-n_keys * math.log(rate) / math.log(2) ** 2 / 64))
    hashes = max(1, round(-math.log2(rate)))
    bits = keys.select(F.explode(F.array(*bit_positions(F.col("key"), seed, hashes, 64 * n_words))).alias("bit"))
    rows = (bits.groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("value")).collect())
    words = [0] * n_words
    for row in rows:
        words[row["word"]] = row["value"]
    return BloomLevel(seed, hashes, words)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Filters that tell ``listed`` keys from all others in ``universe`` (distinct rows, column ``key``)."""
    inside, outside = listed, universe.join(F.broadcast(listed), "key", "left_anti")  # the list itself is a small input
    n_inside, n_outside, levels = inside.count(), outside.count(), []
    while n_inside:
        level = build_level(inside, n_inside, n_outside, 2 * len(levels))
        levels.append(level)
        mistaken = outside.where(level.might_contain(F.col("key")))
        inside, outside, n_inside, n_outside = mistaken, inside, mistaken.count(), n_inside
    return levels


def contains(levels: list[BloomLevel], key: Column) -> Column:
    """Whether ``key`` (of the universe) is listed."""
    found = F.lit(False)
    for level in reversed(levels):
        found = level.might_contain(key) & ~found
    return found


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, host, path, the fitting rule (the longest wins) and the verdict for each page.

    Where no rule fits, ``rule`` is null and the verdict is ``default``. A null URL, or one
    without ``://``, has an empty host and path, which no rule fits. Every input row gives
    one row, repeated rows included. No rules, or an empty table, are fine.
    """
    spark = pages.sparkSession
    lengths = {len(rule.pattern) - rule.pattern.index("/") for rule in rules}
    url = F.col(url_col).cast("string")
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    stored = scratch_path(spark, "url-keys")
    urls.select(F.explode(keys).alias("key")).distinct().write.parquet(stored)
    universe = spark.read.parquet(stored)
    cascades = {}
    for action in ("allow", "block"):
        listed = [(rule.pattern,) for rule in rules if rule.action == action]
        cascades[action] = build_cascade(spark.createDataFrame(listed, "key string"), universe)
    either = lambda key: contains(cascades["allow"], key) | contains(cascades["block"], key)
    fitting = F.transform(F.filter(keys, either), lambda key: F.struct(F.length(key), key.alias("key")))
    rule = F.array_max(fitting)["key"]
    verdict = (F.when(F.col("rule").isNull(), default)
               .when(contains(cascades["block"], F.col("rule")), "block").otherwise("allow"))
    return urls.withColumn("rule", rule).withColumn("verdict", verdict)
