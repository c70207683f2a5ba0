"""The stages of the corpus pipeline on made-up documents with odd texts and clashing column names."""

import random

import pytest

import corpus_pipeline

CLASHES = ["row", "kept", "kept_text", "dropped_id", "leaking_id", "token_ids", "others", "component_id", "bucket"]
SCHEMA = "doc_id BIGINT, text STRING, n_chars INT, lang STRING, " + ", ".join(f"{name} STRING" for name in CLASHES)


def made_up_documents():
    rng = random.Random(12)
    sentence = lambda n: " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."
    texts = {i: "\n".join(sentence(15) for _ in range(6)) for i in range(1, 9)}
    texts[9] = texts[1].replace(".", "!", 1)  # nearly a copy of the first
    texts[10] = sentence(40) + "\n" + texts[2][:200] + "\n" + sentence(40)  # shares a passage with the second
    return texts, sentence(30)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts, item = made_up_documents()
    texts[11] = texts[3][:150] + "\n" + item
    rows = [(i, t, len(t), "xx", *CLASHES) for i, t in texts.items()]
    rows += [(12, None, 0, None, *CLASHES), (13, "", 0, "xx", *CLASHES), (14, "too short", 9, "xx", *CLASHES), rows[4]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_columns_and_clean_documents(spark, tables):
    texts, _ = made_up_documents()
    done = corpus_pipeline.run(spark, tables)
    assert sorted(done.columns) == sorted(SCHEMA.replace(",", "").split()[::2])
    found = {r.doc_id: r for r in done.collect()}
    assert set(found) == {1, 2, 3, 4, 5, 6, 7, 8, 10}
    for i, row in found.items():
        assert row.n_chars == len(row.text) and row.kept_text == "kept_text" and row.row == "row" and len(row.token_ids) > 100
        assert row.text == texts[i] or i == 10 and len(texts[i]) - 210 < len(row.text) < len(texts[i]) - 150
    assert done.count() == 10  # the repeated row stays repeated


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_on_odd_and_no_documents(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id > 11")
    got = {r.doc_id: r.text for r in stage(spark, docs, tables).collect()}
    assert got == ({} if name == "quality rules" else {12: None, 13: "", 14: "too short"})
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_quality_rules_send_only_texts_to_python(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.drop_low_quality(spark, docs, tables)
    assert kept.schema == docs.schema
    assert "MapInArrow" not in kept._jdf.queryExecution().executedPlan().toString()
