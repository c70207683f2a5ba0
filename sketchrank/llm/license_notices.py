"""Short licence notices in texts, also with small changes.

A notice with at most ``k`` changed characters still holds one of any ``k + 1`` pieces it is cut
into (the pigeonhole principle). One pass over a text finds all pieces of all notices. Around
each piece, an approximate regular expression then looks for the whole notice, counts its
changes and gives its span.

Notices are compared as words in lower case with single spaces between them, so line ends and
punctuation don't matter.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sketchrank.llm.texts import map_texts, texts_of

#: A notice may have one changed character for so many that it has.
CHARACTERS_PER_CHANGE = 12

#: Phrases that must stand word for word, with the licence they name.
EXACT_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that may have small changes, with the licence they name.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "boost software license": "boost",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}

#: Bytes of a text that belong to words, A-Z in lower case; all others part words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

COLUMNS = ("n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT, base_labels STRING, labels STRING, "
           "score DOUBLE, notices ARRAY<STRUCT<label: STRING, first_word: BIGINT, words: INT, changes: INT>>")


@dataclass(frozen=True)
class Notice:
    """A phrase to search for, with a space at both ends so that it matches whole words."""

    phrase: str
    label: str
    changes: int
    exact: bool

    def pieces(self) -> list[tuple[int, str]]:
        """The phrase cut into one piece more than it may have changes, with their places."""
        cuts = [len(self.phrase) * k // (self.changes + 1) for k in range(self.changes + 2)]
        return [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


def notice(phrase: str, label: str, exact: bool = False) -> Notice:
    return Notice(f" {phrase} ", label, 0 if exact else len(phrase) // CHARACTERS_PER_CHANGE, exact)


class Search:
    """Finds notices in texts of words parted by single spaces."""

    def __init__(self, notices: list[Notice]):
        self.notices = notices
        found: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(notices):
            for place, piece in item.pieces():
                found.setdefault(piece, []).append((number, place))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.seeds.add_word(piece, (len(piece), uses))
        if found:
            self.seeds.make_automaton()
        self.patterns = [regex.compile(f"(?b)(?:{regex.escape(x.phrase)}){{e<={x.changes}}}") for x in notices]

    def places(self, text: str) -> list[tuple[int, int, int, Notice]]:
        """Start, end, number of changes and notice of each place, sorted by start."""
        found, searched_to = {}, {}
        for end, (size, uses) in self.seeds.iter(text) if len(self.seeds) else ():
            for number, place in uses:
                item, start = self.notices[number], end + 1 - size - place
                if text.startswith(item.phrase, max(start, 0)) and start >= 0:
                    found[number, start] = (start, start + len(item.phrase), 0, item)
                elif item.changes and start > searched_to.get(number, -1):
                    # Changes shift the notice by as many characters at most.
                    low, high = max(0, start - item.changes), start + len(item.phrase) + item.changes
                    match = self.patterns[number].search(text, low, high)
                    if match:
                        found.setdefault((number, match.start()), (*match.span(), sum(match.fuzzy_counts), item))
                        searched_to[number] = match.start() + item.changes
        return sorted(found.values(), key=lambda x: (x[0], x[1], x[3].phrase, x[3].exact))


def describe(text: bytes, search: Search) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    words = text.translate(WORD_BYTES).split()
    plain = f" {b' '.join(words).decode(errors='replace')} "
    notices, starts, closest, word, at = [], [], 0.0, 0, 0
    base, labels = set(), set()
    for start, end, changes, item in search.places(plain):
        word, at = word + plain.count(" ", at, start), start
        first = word - (plain[start] != " ")
        labels.add(item.label)
        closest = max(closest, 1 - changes / len(item.phrase))
        if item.exact:
            starts.append(first)
            base.add(item.label)
        else:
            notices.append({"label": item.label, "first_word": first, "words": len(plain[start:end].split()), "changes": changes})
    join = lambda names: ",".join(sorted(names))
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            join(base), join(labels), closest, notices)


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, exact: dict[str, str] = EXACT_PHRASES) -> DataFrame:
    """``doc_id`` and what licence notices each text has.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: the number of
    places where a phrase of ``exact`` stands, the first and the last of them (words counted
    from 0, null without any) and their labels; ``labels``: those and the labels of all notices
    found, sorted and joined by commas; ``score``: how close the closest notice is (1: unchanged,
    0: none found); ``notices``: label, first word, number of words and changed characters of each.

    A null text counts as an empty one, which has no notices. Repeated rows give repeated
    results. Columns other than ``doc_id`` and ``text`` are not read.
    """
    wanted = [notice(p, label, True) for p, label in exact.items()] + [notice(p, label) for p, label in notices.items()]
    names = StructType.fromDDL(COLUMNS).names

    def start() -> Callable[[list[bytes]], dict]:
        search = Search(wanted)

        def compute(texts: list[bytes]) -> dict:
            return dict(zip(names, map(list, zip(*(describe(text, search) for text in texts)))))

        return compute

    return map_texts(texts_of(docs), start, COLUMNS)
