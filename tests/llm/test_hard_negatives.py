"""Mined negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from sketchrank.llm import hard_negatives
from sketchrank.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, score STRING"


def compare_all(rows, is_anchor, positives=5, negatives=3):
    sound = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, la in sound:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in sound if i != a)
        for p, positive, _ in [x for x in scored if x[2] == la][:positives]:
            fits = [x for x in scored if x[2] != la and 50 * -p <= 100 * -x[0] <= 95 * -p][:negatives]
            out += [(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def random_rows(n, dims=24):
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, dims))
    labels = random.integers(0, 4, n)
    vectors = (centres[labels] + random.normal(size=(n, dims)) * 2).astype("f4") / 10
    vectors[n // 2:n // 2 + 40] = vectors[0]  # ties
    return [(i, vectors[i].tolist(), int(labels[i]), "x") for i in range(n)]


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "FILE_ROWS", 200)
    rows = random_rows(700) + [
        (700, None, 1, "x"), (710, [0.1] * 24, None, "x"), (720, [0.1] * 23 + [float("nan")], 1, "x"),
        (730, [0.1] * 23 + [None], 1, "x"), (740, [float("inf")] * 24, 1, "x"), (750, [], 2, None),
        (760, [0.0] * 24, 2, "x"), (None, [0.1] * 24, 2, "x"),
    ]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    expected = compare_all(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected


def test_bounds_hold_for_every_pair():
    vectors = np.random.default_rng(1).integers(-200, 200, (300, 128))
    codes, alignments, rest = hard_negatives.encode(vectors)
    low, high = hard_negatives.Anchors(vectors).bounds(np.arange(300), codes, alignments, rest)
    exact = vectors @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    length = np.sqrt((vectors ** 2).sum(1))
    assert np.median((high - low) / (length[:, None] * length)) < 0.5


def test_few_and_no_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(frame([]), F.col("vec_id") > 0).count() == 0
    assert mine_hard_negatives(frame(random_rows(60)), F.lit(False)).count() == 0
    assert mine_hard_negatives(frame([(1, [0.5], 1, None)]), F.lit(True)).count() == 0
    three = [(1, [1.0], 1, None), (2, [1.0], 1, None), (3, [0.6], 2, None)]
    assert sorted(map(tuple, mine_hard_negatives(frame(three), F.col("vec_id") == 1).collect())) == [
        (1, 2, 1, 3, 65536, 256 * 153)]
