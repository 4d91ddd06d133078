"""Operators over documents, against brute-force versions on small made-up rows."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyline.llm import decontaminate, jaccard_join, repeated_text, toxicity
from keyline.llm.tables import components

SCHEMA = "doc_id long, text string, n long, mark string, key long, component string"


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2, "y") for i, t in texts.items()], SCHEMA).repartition(3)


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def shingles(text):
    w = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")
    w = [x for x in w if x]
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: " \n\t ", 3: "One two", 4: "one  TWO", 5: "one two three four five", 6: "é a b c d"}
    passage = words(rng, 60)
    for i in range(10, 60):
        base = words(rng, rng.choice([5, 30, 120, 400]))
        texts[i] = " ".join(base)
        texts[100 + i] = " ".join(w if rng.random() > 0.03 else "changed" for w in base)
        texts[200 + i] = texts[i].upper()
        texts[300 + i] = " ".join(passage + words(rng, 80))
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in texts}


def test_near_duplicates_of_a_large_group(spark, monkeypatch):
    # Small blocks, so that one group is compared by several tasks.
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 8)
    monkeypatch.setattr(jaccard_join, "_PIVOT_ROWS", 8)
    rng = random.Random(1)
    base = words(rng, 200)
    texts = {i: " ".join(w if rng.random() > 0.02 else f"x{i}" for w in base) for i in range(60)}
    sets = {i: shingles(t) for i, t in texts.items()}
    reached, todo = {0}, [0]
    while todo:
        a = todo.pop()
        new = {b for b in texts if b not in reached and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
        reached |= new
        todo += new
    got = {r.doc_id for r in jaccard_join.near_duplicates(frame(spark, texts)).collect() if r.component_id == 0}
    assert got == reached and len(reached) > 2


def test_empty_tables(spark):
    none = frame(spark, {1: "x"}).where("doc_id < 0")
    assert jaccard_join.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(none, items).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40), (50, 51), (50, 51)]
    got = {tuple(r) for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(21)} | {(30, 30), (31, 30), (50, 50), (51, 50)}


def test_repeated_passages_equal_all_substrings(spark):
    rng = random.Random(2)
    shared = "".join(rng.choice("abcdé ") for _ in range(900))
    texts = {0: None, 1: "", 2: "a" * 1500, 3: "ab" * 300, 4: "b" + "ab" * 230, 5: "q" * 399, 6: "q" * 400, 7: "zq" + "q" * 400}
    for i in range(8, 30):
        own = "".join(rng.choice("abcd ") for _ in range(rng.choice([0, 50, 700])))
        cut = rng.randrange(500)
        texts[i] = own + shared[cut : cut + rng.choice([100, 395, 420, 600])] + own[::-1]
    data = {i: (t or "").encode() for i, t in texts.items()}
    uses = Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    want = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for at in range(len(b) - 399):
            if uses[b[at : at + 400]] > 1:
                gone[at : at + 400] = b"\1" * 400
        want[i] = (bytes(x for x, g in zip(b, gone, strict=True) if not g), len(b), sum(gone), bytes(gone).lstrip(b"\0").count(b"\0\1") + (1 in gone))
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeated_text.remove_repeats(frame(spark, texts)).collect()}
    assert got == want


def test_repeated_passages_as_text_keep_whole_characters(spark):
    passage = "".join(random.Random(5).choice("abcd ") for _ in range(399))
    # The letters before the passage differ in their first byte and share the second.
    texts = {1: "own é" + passage, 2: "other \u0129" + passage, 3: "alone ü"}
    got = {r.doc_id: (r.kept, r.n_removed) for r in repeated_text.remove_repeats(frame(spark, texts), as_text=True).collect()}
    assert got == {1: ("own ", 400), 2: ("other ", 400), 3: ("alone ü", 0)}


def test_multikey_quicksort():
    import numpy as np

    tokens = np.random.default_rng(0).integers(0, 50, (2, 20_000))
    order = repeated_text.multikey_quicksort(tokens)
    assert (tokens[:, order] == tokens[:, np.lexsort(tokens[::-1])]).all()


def test_leaks_with_edited_words(spark):
    rng = random.Random(3)
    items = {i: words(rng, rng.choice([12, 25, 40, 70]), 5000) for i in range(40)}
    texts, want = {900: None, 901: "", 902: " ".join(words(rng, 5000, 5000))}, set()
    for i, item in items.items():
        for copy, edits in enumerate((0, len(item) // 10)):
            held = list(item)
            for at in rng.sample(range(len(held)), edits):
                held[at] = rng.choice(["", "new", "two new"])
            said = words(rng, 100, 5000) + held + words(rng, 30, 5000)
            texts[2 * i + copy] = ", ".join(w for w in said if w).upper()
            want.add((2 * i + copy, i))
    benchmark = spark.createDataFrame([(i, " ".join(w), 0) for i, w in items.items()] + [(99, None, 0), (98, "", 0)], "item_id long, text string, doc_id long")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame(spark, texts), benchmark).collect()}
    assert got <= want and len(got) >= 0.97 * len(want)
    assert {(2 * i, i) for i in items} <= got


def test_leaks_with_as_many_edits_as_allowed(spark):
    rng = random.Random(13)
    items = {i: words(rng, rng.choice([6, 12, 25, 40, 70]), 5000) for i in range(200)}
    texts = {}
    for i, item in items.items():
        held = list(item)
        for at in rng.sample(range(len(held)), len(held) // 5):
            held[at] = rng.choice(["", "new", held[at] + " more"])
        texts[i] = " ".join(w for w in words(rng, 100, 5000) + held + words(rng, 30, 5000) if w)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame(spark, texts), benchmark).collect()}
    assert got == {(i, i) for i in items}


def test_leaks_of_short_items(spark):
    items = {1: "Yes!", 2: "red fox", 3: "one two three", 4: "a b c d", 5: "v w x y z", 6: "...", 7: "la la la la"}
    texts = {10: "oh, yes", 11: "the red, fox", 12: "red big fox", 13: "one two", 14: "One two three.", 15: "a b c d e", 16: "a b d c"}
    texts |= {17: "so v w q y z", 18: "v w q q z", 19: "la la la", 20: "la la la la la", 21: "yes", 22: "fox red"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame(spark, texts), benchmark).collect()}
    assert got == {(10, 1), (21, 1), (11, 2), (14, 3), (15, 4), (17, 5), (20, 7)}


def test_edit_distance_inside_a_text():
    import numpy as np

    item = np.array([1, 2, 3, 4], np.uint64)
    assert decontaminate.edit_distance_within(item, np.array([9, 9, 1, 2, 4, 9], np.uint64))[0] == 1
    assert decontaminate.edit_distance_within(item, np.array([9, 1, 2, 3, 4], np.uint64)) == (0, 5)


@pytest.fixture(scope="module")
def opinions(spark):
    # Insults are made up of harmless stems for this test.
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        text, toxic = words(rng, rng.choice([8, 60, 300])), i % 8 == 0
        if toxic:
            text[rng.randrange(len(text))] = "grumblefuz" + rng.choice(["", "s", "ing"])
        rows.append((i, " ".join(text), int(toxic) if i % 3 else None))
    return spark.createDataFrame(rows + [(5000, None, None), (5001, "", None)], "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_texts(spark, opinions):
    train = opinions.where("doc_id % 4 != 1")
    model = toxicity.train(train.drop("toxic"), train.select("doc_id", "toxic"))
    rows = toxicity.score(opinions.drop("toxic"), model).collect()
    assert len(rows) == 1202 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.doc_id % 4 == 1 and r.doc_id < 5000]
    right = sum((r.score >= 0.3) == (r.doc_id % 8 == 0) for r in held)
    assert right >= 0.97 * len(held)
    inside = [r for r in rows if r.doc_id % 8 == 0]
    assert sum(r.score >= 0.3 for r in inside) >= 0.95 * len(inside)


def test_toxicity_without_labels(spark, opinions):
    model = toxicity.train(opinions, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {round(r.score, 3) for r in toxicity.score(opinions.limit(5), model).collect()} == {0.001}
    assert toxicity.score(opinions.where(F.lit(False)), model).count() == 0


def test_digest_of_shingle_order_is_stable():
    from keyline.llm.wordhash import shingle_hashes

    a, b = shingle_hashes(["A b  c\td e f", "a B c d e F"])
    assert hashlib.md5(a.tobytes()).digest() == hashlib.md5(b.tobytes()).digest() and len(a) == 2
