"""The corpus jobs against brute-force versions and exact round trips, on small made-up texts."""

import base64
import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from tokenizers import Tokenizer

from sketchrank.config import scratch_path
from sketchrank.llm import (
    byte_bpe,
    decontamination,
    language_model,
    near_duplicates,
    quality,
    repeated_passages,
    token_records,
    toxicity,
    url_filter,
    warc,
)
from sketchrank.llm.texts import texts_of

WORDS = ["river", "stone", "Light", "over", "quiet", "morning", "été", "train", "letter", "glass", "seven", "cloud"]


def made_up_rows() -> list[tuple]:
    """Random texts with copies, near copies and shared passages, and odd ones: null, empty, blank, very long."""
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))
    texts = [text(rng.randrange(1, 120)) for _ in range(60)]
    passage = text(30)
    texts += [texts[3], texts[3], texts[5] + " tail", texts[7].replace("river", "brook", 1)]
    texts += [text(20) + " " + passage + "\n" + text(5) for _ in range(4)]
    texts += [None, "", " \n\t ", "ab" * 20_000, "word " * 3000, "two words", "two words", "a  b\n c   d ", "<|endoftext|>"]
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    return [*rows, rows[3]]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), "doc_id long, text string, row string, bucket int").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i: (text or "") for i, text, *_ in made_up_rows()}


def empty(df):
    return df.limit(0)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in texts):
            break
    rows = near_duplicates.find_components(docs).collect()
    assert len(rows) == len(made_up_rows())
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in texts}
    assert near_duplicates.find_components(empty(docs)).count() == 0


def test_every_sketch_coordinate_is_filled():
    sketches = near_duplicates.sketch_sets([np.array([7], np.uint64), np.arange(5000, dtype=np.uint64)])
    assert (sketches < np.uint64(2**64 - 1)).all()


def test_alike_texts_are_compared_in_their_first_common_band_only():
    words = [f"word{k}" for k in range(200)]
    found = near_duplicates.describe_texts([" ".join(words).encode(), " ".join([*words[:-1], "other"]).encode()])
    sets = near_duplicates.shingle_sets([" ".join(words).encode(), " ".join([*words[:-1], "other"]).encode()])
    common = [key for key in found["bands"][0].tolist() if key in found["bands"][1].tolist()]
    links = {key: near_duplicates._links(pa.table({
        "key": [key] * 2, "asks": [False, True], "doc_id": [1, 2], "component": [1, 2], "bands": found["bands"],
        "sketch": found["sketch"], "shingles": [np.sort(x.view(np.int64)) for x in sets]})).to_pylist() for key in common}
    assert len(common) > 1 and links == {key: [{"a": 1, "b": 2}] if key == common[0] else [] for key in common}


def test_repeated_passages_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = set()
        for k, window in enumerate(windows):
            if window in seen:
                gone.update(range(k, k + 50))
        seen.update(windows)
        spans = sum(k - 1 not in gone for k in gone)
        expected[i] = (len(data), len(gone), spans, hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest())
    rows = repeated_passages.removal_digests(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
    assert repeated_passages.removal_digests(empty(docs)).count() == 0


def test_texts_shorter_than_a_passage_stay_whole(spark):
    docs = spark.createDataFrame([(i, "all of these are short") for i in range(5)], "doc_id long, text string").coalesce(1)
    assert {(r.n_bytes, r.n_removed) for r in repeated_passages.removal_digests(docs).collect()} == {(22, 0)}


def test_segments_do_not_depend_on_the_texts_around(monkeypatch):
    rng = random.Random(2)
    texts = [bytes(rng.choice(b"abc") for _ in range(size)) for size in (0, 49, 50, 700, 3, 400)] + [b"ab" * 300]
    cut = lambda some: [(s.key.tolist(), s.windows.tolist()) for s in map(repeated_passages.cut_segments, some)]
    alone = cut([text] for text in texts)
    monkeypatch.setattr(repeated_passages, "CUT_BYTES", 64)
    (keys, windows), = cut([texts])
    assert keys == [key for own, _ in alone for key in own] and windows == [run for _, own in alone for run in own]
    assert sum(windows) == sum(max(0, len(text) - 49) for text in texts) and max(windows) <= repeated_passages.MOST_WINDOWS


def test_merged_transforms_give_suffix_order():
    rng = random.Random(1)
    parts = [[bytes(rng.choice(b"ab") for _ in range(rng.randrange(1, 30))) for _ in range(9)] for _ in range(3)]
    shards = [np.frombuffer(b"\0".join([*part, b""]), np.uint8) for part in parts]
    place, block = repeated_passages.merge_transforms(shards, 12)
    assert len(set(repeated_passages.merge_transforms(shards, 13)[1].tolist())) > len(set(block.tolist()))
    whole = b"".join(shard.tobytes() for shard in shards)
    heads = [whole[k:k + 12].split(b"\0")[0] for k in place]
    assert heads == sorted(heads) and sorted(place) == list(range(len(whole)))
    assert all((a == b) == (x == y) for (a, b), (x, y) in zip(pairwise(heads), pairwise(block)) if len(a) == len(b) == 12)


def test_byte_bpe_equals_the_library(docs, texts):
    ranks = byte_bpe.default_ranks()
    with open(ranks, "rb") as file:
        pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs)).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_token_records_round_trip(spark, docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    index = token_records.write_records(docs.dropDuplicates(["doc_id"]), scratch_path(spark, "test-records"))
    rows = token_records.with_starts(token_records.read_records(index)).orderBy("doc_id").collect()
    start = 0
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    assert len(rows) == len(texts)


def test_words_are_encoded_once_whatever_marks_follow(monkeypatch):
    # Made-up texts: white space, marks, letters and symbols in any order.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_records.TextEncoder(file.read())
    draw = random.Random(5)
    pieces = ["a", "Be", " ", "  ", "\n", "\t", "9", "é", "'s", "!", ",", "<|endoftext|>", "\u0120", "\x1f", "中", "\r\n", "\u3000", "&."]
    odd = ["", " ", " a", "a ", *("".join(draw.choices(pieces, k=draw.randrange(1, 14))) for _ in range(5000))]
    assert encoder.encode(odd) == encoder.whole(odd)
    asked, after_spaces = [], encoder.after_spaces
    monkeypatch.setattr(encoder, "after_spaces", lambda words: asked.extend(words) or after_spaces(words))
    texts = ["The river, the river. A river!", "No river; the train?"]
    assert encoder.encode(texts) == encoder.whole(texts)
    assert asked.count("river") == 1 and not {"river,", "river.", "river!", "river;"} & set(asked)


def test_damaged_records_are_noticed(tmp_path):
    data = bytearray(token_records.frame(np.arange(9), 2))
    data[15] ^= 1
    (tmp_path / "x").write_bytes(data)
    with open(tmp_path / "x", "rb") as file, pytest.raises(ValueError, match="data"):
        token_records.read_frame(file, 0)


def plain_trigram_model(texts: list[str], discounts: dict) -> Callable[[str], float]:
    """The same model by plain counting: log10 probability of a text."""
    tokens = lambda text: ["<s>", "<s>", *text.encode().lower().split(), "</s>"]
    counts = {3: Counter(gram for text in texts for gram in zip(*(tokens(text)[k:] for k in range(3))))}
    for size in (2, 1):
        counts[size] = Counter()
        for gram, n in counts[size + 1].items():
            counts[size][gram[1:]] += n if gram[1] == "<s>" else 1
    contexts = {size: defaultdict(list) for size in counts}
    for size, grams in counts.items():
        for gram, n in grams.items():
            contexts[size][gram[:-1]].append(n)

    def chance(gram: tuple) -> float:
        lower = chance(gram[1:]) if len(gram) > 1 else 1 / (len(counts[1]) + 1)
        there, n, off = contexts[len(gram)][gram[:-1]], counts[len(gram)][gram], (0, *discounts[len(gram)])
        return (n - off[min(n, 3)] + sum(off[min(x, 3)] for x in there) * lower) / sum(there) if there else lower

    return lambda text: sum(math.log10(chance(gram)) for gram in zip(*(tokens(text)[k:] for k in range(3))))


def test_language_model_matches_plain_counting(spark, docs, texts):
    docs = docs.dropDuplicates(["doc_id"])
    model = language_model.train(docs.where("doc_id % 3 > 0"), scratch_path(spark, "test-model"))
    score = plain_trigram_model([text for i, text in texts.items() if i % 3], model.discounts)
    rows = language_model.score_texts(docs, model).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx({i: score(text) for i, text in texts.items()}, rel=1e-6)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_language_model_of_no_texts(spark, docs):
    model = language_model.train(empty(docs), scratch_path(spark, "empty-model"))
    assert model.tokens == 0
    assert {r.score for r in language_model.score_texts(docs, model).where("n_tokens = 1").collect()} == {0.0}
    assert language_model.score_texts(empty(docs), model).count() == 0


def test_url_rules_match_a_direct_search(spark):
    rules = [url_filter.Rule("allow", "com/"), url_filter.Rule("block", "example.com/en/"), url_filter.Rule("block", "net/es/")]
    urls = ["http://a.example.com/en/1", "https://EXAMPLE.com/fr?x=/en/", "http://x.net/es/", "http://x.net/es", "ftp://b.org/",
            "http://example.com", "no scheme", "", None, "http://notexample.com/en/", "http://x.com/a#b", "http://x.com/a#b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_filter.judge_urls(pages, rules).collect():
        rest = (urls[row.page_id] or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in rules if path.startswith(r.pattern[r.pattern.index("/"):])
                and ("." + host).endswith("." + r.pattern[:r.pattern.index("/")])]
        best = max(fits, key=lambda r: len(r.pattern), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (
            host, path, best and best.pattern, best.action if best else "allow")


def test_quality_counts_match_brute_force(spark, docs, texts):
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    for row in quality.judge_documents(docs, labels).collect():
        words = texts[row.doc_id].encode().split()
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {i for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for i in range(k, k + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_line_model_settles_however_long_it_trains():
    # Made-up pages: the bad ones end in menus, but a few are learned from their prose.
    prose, menu = b"The river was quiet in the morning and the train came late.\n", b"HOME | SHOP | LOGIN | $$$\n"
    runs = quality.training_lines([prose * (300 + i) + (menu * 3000 if i % 2 else b"") for i in range(30)])
    good = np.array([1.0, 0.0] * 15)
    for steps in (100, 101, 400):
        share = quality.judge_texts([prose * 10, menu * 10], quality.train_field(runs, good, steps))["content_share"]
        assert share[0] > 0.9 and share[1] < 0.1


def test_line_model_learns_from_the_ends_of_long_texts(spark):
    # Made-up pages: the bad ones end in menus, far behind a beginning like that of the good ones.
    prose = "The river was quiet in the morning and the train came late.\n"
    rows = [(i, prose * (300 + i) + ("HOME | SHOP | LOGIN | $$$\n" * 3000 if i % 2 else ""), 1 - i % 2) for i in range(30)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, quality int")
    field = quality.learn_field(texts_of(docs), docs)
    judged = quality.judge_texts([prose.encode() * 10, b"HOME | SHOP | LOGIN | $$$\n" * 10], field)["content_share"]
    assert judged[0] > 0.9 and judged[1] < 0.1


def test_archives_round_trip(spark):
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "<p>one</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, scratch_path(spark, "test-archives"))).collect()}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        first = next(k for k, other in enumerate(html) if (other or "") == (text or ""))
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i].payload_bytes == len(payload) and rows[i].refers_to == (None if first == i else first)
        assert bytes(rows[i].payload) == (payload if first == i else b"")


def test_archive_reader_rejects_wrong_lengths():
    record = warc.format_record(1, "http://x/", b"abc", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"abc"
    with pytest.raises(ValueError, match="long"):
        warc.parse_record(record[:-5])
    assert zstandard.ZstdDecompressor().decompress(zstandard.ZstdCompressor().compress(record)) == record


def test_leaks_are_found_with_changed_parameters(spark):
    # Made-up questions; document 1 holds the first verbatim, 2 with new numbers, 3 none.
    question = "A train leaves the old station at 7 with 120 people and stops after 35 km so how many people are left on it"
    docs = spark.createDataFrame([
        (1, "Some text before. " + question + ". And after."), (2, question.replace("7", "9").replace("120", "300")),
        (3, "Nothing of the kind is to be found here, only many other words that say very little at all."), (4, None), (5, ""),
    ], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, question), (11, "short one"), (12, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed_slots for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {(1, 10), (2, 10)} and found[1, 10] == 0 and found[2, 10] == 2
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def found_leaks(spark, texts: list[str], items: list[str]) -> set[tuple[int, int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}


def test_leaks_are_found_in_other_capitals(spark):
    # A made-up question with a name in nearly every window.
    question = "When does Anna from Lisbon meet her friend Bruno near the old Harbour so that Carla can still see Porto by 7"
    texts = [question.upper(), question.lower(), question.title(), question.upper().replace("7", "9"), question.replace("Anna", "Dora")]
    assert found_leaks(spark, texts, [question]) == {(i, 0) for i in range(5)}


def test_numbers_do_not_stand_for_names(spark):
    # A made-up question with a name in every window, with other names, with numbers and with units in their places.
    question = "we ask when Anna will meet her friend Bruno near the old Harbour so that all of them see Porto again"
    names = ["Anna", "Bruno", "Harbour", "Porto"]
    changed = lambda values: " ".join(dict(zip(names, values)).get(word, word) for word in question.split())
    assert found_leaks(spark, [changed(["Carla", "Dora", "Castle", "Faro"]), changed("3456"), changed(["km"] * 4)], [question]) == {(0, 0)}


def test_a_verbatim_item_is_a_leak_beside_its_variants(spark):
    # Made-up exercises from one template.
    question = "A train leaves the old station at 7 with 120 people and stops after 35 km so how many people are left on it"
    variants = [question, question.replace("7", "9").replace("120", "300"), question.replace("7", "4").replace("120", "80")]
    assert found_leaks(spark, [". ".join(variants)], variants[:2]) == {(0, 0), (0, 1)}


def test_short_items_are_found_at_any_position(spark):
    # Made-up questions of 3, 8 and 9 words, and one of numbers.
    items = ["Who wrote it?", "what is the name of the longest river", "how many legs does a very old spider have", "1 2 3 5 8 13 21 34 55"]
    texts = ["so " * k + item + " and more" for item in items for k in range(3)]
    assert found_leaks(spark, [*texts, "1 2 3 5 8 13 22 35 56", "who wrote this", ""], [*items, "", " ?"]) == {(i, i // 3) for i in range(12)}


def test_toxic_words_are_learned_and_found_when_disguised(spark):
    # Made-up labels: the invented word "grubnok" stands for an insult.
    rows = [(i, f"you are a grubnok number {i}" if i % 4 == 0 else f"you are a friend number {i}", int(i % 4 == 0)) for i in range(80)]
    rows += [(900, "what a GRUBN0K!", 0), (901, "what a friend", 0), (902, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.drop("toxic"), docs.where("doc_id < 900")).collect()}
    assert scores[900] > 0.5 > scores[901] and scores[902] < 0.5


def test_harmless_phrases_and_word_beginnings():
    # A made-up lexicon.
    density = toxicity.Matcher({"trash": 3.0, "idio*": 2.0}, ("trash can",)).density
    assert density(b"put it in the Trash Can") == 0 < density(b"the can is trash")
    assert density("you \u0456di0ts".encode()) > 0 == density(b"an audioidiom")
