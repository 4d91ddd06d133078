"""The corpus pipeline on small made-up tables."""

import random

import numpy as np

import corpus_pipeline
from keyline.llm import toxicity
from keyline.llm.tables import split_by


def _text(rng, n, prefix="w"):
    return " ".join(f"{prefix}{rng.randrange(5_000)}" for _ in range(n))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    texts = {i: _text(rng, 120) for i in range(40)}
    texts[50] = texts[3]
    texts[51] = texts[4] + " end"
    question = _text(rng, 40, "q")
    texts[52] = f"{_text(rng, 50)} {question} {_text(rng, 50)}"
    passage = _text(rng, 90, "p")
    texts[53], texts[54] = f"{_text(rng, 60)} {passage}", f"{passage} {_text(rng, 60)}"
    texts |= {55: None, 56: "", 57: "a"}
    rows = [(i, t, "en", None, None if t is None else len(t), f"word {i}", -i, "bits", 1.5) for i, t in texts.items()]
    names = "doc_id long, text string, lang string, source string, n_chars long, word string, slot long, bitmap string, score double"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == set(texts) - {50, 51, 52}
    for i, r in kept.items():
        assert (r.word, r.slot, r.bitmap, r.score) == (f"word {i}", -i, "bits", 1.5)
        if i in (53, 54):
            assert r.text in texts[i] and len(r.text) < len(texts[i]) - 300 and r.n_chars == len(r.text)
        else:
            assert r.text == texts[i]
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(tokens) == set(kept) and all(r.restored for r in tokens.values())


def test_passages_of_fifty_short_words_are_cut(spark, tmp_path):
    rng = random.Random(4)
    passage = _text(rng, 51, "p")
    assert len(passage) < 350
    texts = {i: _text(rng, 120) for i in range(6)}
    before, after = texts[1], texts[2]
    texts |= {1: f"{before} {passage}", 2: f"{passage} {after}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, str(tmp_path)).collect()}
    assert kept == texts | {1: f"{before} ", 2: f" {after}"}


def test_pipeline_of_empty_tables(spark, tmp_path):
    for name, schema in (
        ("documents", "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", "doc_id long, quality int, toxic int"),
        ("benchmark", "item_id long, text string"),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_short_texts_have_no_letter_groups():
    # A group can end with the line end that follows each text.
    found = list(toxicity._distinct_slots([None, "", "abc", "abcdefgh", None, "abcde"]))
    assert [len(f) for f in found] == [0, 0, 0, 5, 0, 2]
    alone = list(toxicity._distinct_slots(["abcde"]))
    assert np.array_equal(found[-1], alone[0])


def test_split_keeps_columns_of_any_name(spark):
    rows = [(i, f"s{i}", i / 2, "b", "r") for i in range(100)]
    df = spark.createDataFrame(rows, "id long, slot string, word double, bitmap string, row string")
    maybe, clean = split_by(df, "id", spark.range(10))
    assert sorted(map(tuple, maybe.unionByName(clean).collect())) == rows
    assert {r.id for r in maybe.collect()} >= set(range(10)) and clean.count() > 80
