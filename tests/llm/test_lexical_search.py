"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from sketchrank.llm import lexical_search
from sketchrank.llm.lexical_search import best_documents

DOCS, QUERIES = "doc_id BIGINT, text STRING, score STRING", "item_id BIGINT, text STRING, doc_id INT"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, queries, k):
    texts = [(i, Counter(w)) for i, t, _ in docs if i is not None and (w := words(t))]
    n, total = len(texts), sum(sum(c.values()) for _, c in texts)
    df = Counter(w for _, c in texts for w in c)
    out = []
    for item, text, _ in set(queries):
        ranked = []
        for i, c in texts:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            ranked.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m))
                                for w in words(text) if c[w]), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(ranked)[:k], 1) if s < 0]
    return sorted(out, key=repr)


def made_up_texts(n, rng):
    vocabulary = [f"{a}{b}" for a in "Abcdé" for b in range(60)]
    return [" ".join(vocabulary[min(int(rng.paretovariate(0.5)), 299)] for _ in range(rng.randrange(1, 80))) for _ in range(n)]


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_WORDS", 3000)
    rng = random.Random(8)
    texts = made_up_texts(600, rng)
    texts[100:140] = [texts[7]] * 40  # ties
    docs = [(i, t, "x") for i, t in enumerate([*texts, None, "", "\n-\t", "A1 " * 50_000])] + [(5, texts[5], "x"), (None, texts[9], "x")]
    queries = [(i, t, 1) for i, t in enumerate(made_up_texts(30, rng) + [None, "", "unknown-word", texts[7], "A1 a1 a1"])]
    queries += [queries[3], (3, "c1 d2", 1), (None, "c3 c4", 1)]
    found = best_documents(spark.createDataFrame(docs, DOCS).repartition(2), spark.createDataFrame(queries, QUERIES), 10)
    assert sorted(map(tuple, found.collect()), key=repr) == score_all(docs, queries, 10)


def test_no_block_has_a_document_above_its_ceiling(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    random_ = np.random.default_rng(5)
    held = [np.sort(random_.choice(40, random_.integers(1, 20), replace=False)).astype("<i4") for _ in range(120)]
    counts = random_.integers(1, 5, sum(map(len, held))).astype("<i4")
    row = {"ids": np.arange(120, dtype="<i8").tobytes(), "lengths": np.full(120, 30, "<i8").tobytes(),
           "sizes": np.array([len(x) for x in held], "<i4").tobytes(), "terms": np.concatenate(held).tobytes(), "counts": counts.tobytes()}
    wanted = random_.integers(0, 3, 40)
    seen = []
    for dense in (32, 0):  # by a table, and by sorting
        monkeypatch.setattr(lexical_search, "DENSE", dense)
        shard = lexical_search.Shard(row, 120, 3600, random_.integers(1, 9000, 40) if not seen else seen[0][0])
        score = np.add.reduceat(shard.scores * wanted[shard.terms], shard.starts)
        ceilings = []
        for term in range(40):
            blocks = shard._blocks(term)
            assert sorted(blocks.docs) == [i for i, x in enumerate(held) if term in x] and len(blocks.starts) > 1
            assert (np.repeat(blocks.ceilings(wanted), blocks.sizes) >= score[blocks.docs]).all()
            ceilings += blocks.ceilings(wanted).tolist()
        seen.append((shard.weights, ceilings))
    assert seen[0][1] == seen[1][1]


def test_queries_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 200)
    rng = random.Random(2)
    docs = [(i, t, "") for i, t in enumerate(made_up_texts(50, rng))]
    queries = [(i, t, 1) for i, t in enumerate(made_up_texts(4, rng))]
    found = best_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, QUERIES), 5)
    assert sorted(map(tuple, found.collect()), key=repr) == score_all(docs, queries, 5)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b", "")], DOCS), spark.createDataFrame([(1, "a b", 1)], QUERIES)
    assert best_documents(docs.limit(0), queries).count() == 0
    assert best_documents(docs, queries.limit(0)).count() == 0
