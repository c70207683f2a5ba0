"""Licence notices against a plain word-by-word search, and notices with changes made for the tests."""

from __future__ import annotations

import random
import re

from sketchrank.llm.license_notices import EXACT_PHRASES, find_notices

SCHEMA = "doc_id BIGINT, text STRING, notices STRING"


def plain_search(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in EXACT_PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_exact_phrases_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["under the MIT License", "Apache License,\nVersion 2.0", "CC-BY-NC", "cc_by\x00nc", "under", "the", "mit", "license",
             "version2", "2", "été", "by", "İ", "CC BY", "NC 4.0", "word", "under the mit license under the mit license"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(400)]
    texts += [None, "", "\n \x7f", "under the mit license", "thunder the mit license", "x" * 200_000 + " cc by nc", "cc by " * 9000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")]
    found = find_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[1:6] == plain_search(texts[row.doc_id]), texts[row.doc_id]
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_changed_notices_are_found_with_their_place(spark):
    texts = {
        1: "This work is licensed under the GNU Genera1 Public\n * Licence, version 3.",
        2: "a b redistribution and use in sorce and binary-forms c",
        3: "Free software. Permision is hereby granted, free of charge, to any person obtaining a copy.",
        4: "under the bsd license",  # three changes away from another notice
        5: "gnu general public license gnu genral public license",
    }
    found = {r.doc_id: r for r in find_notices(spark.createDataFrame([(i, t, "") for i, t in texts.items()], SCHEMA)).collect()}
    spans = {i: [(n.label, n.first_word, n.words, n.changes) for n in r.notices] for i, r in found.items()}
    assert spans == {1: [("gpl", 6, 4, 2)], 2: [("bsd", 2, 8, 1)], 3: [("mit", 2, 13, 1)], 4: [],
                     5: [("gpl", 0, 4, 0), ("gpl", 4, 4, 1)]}
    assert found[4].labels == "" and found[4].score == 0 and 0.8 < found[1].score < 1


def test_empty_table(spark):
    assert find_notices(spark.createDataFrame([], SCHEMA)).count() == 0
