"""Token files, filter audits and conversation repairs, against brute-force versions on small made-up rows."""

import hashlib
import os
import random
import re
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from keyline.llm import conversation_repair, filter_audit, token_files

# Token files ----------------------------------------------------------------------


@pytest.mark.parametrize("ids", [[5], [0, 0, 1], [2**32 - 1, 0, 7], [3] * 700, "uniform", "skewed"])
def test_any_id_can_be_read(ids):
    rng = np.random.default_rng(3)
    if ids == "uniform":
        ids = rng.integers(0, 50_257, 5_000)
    elif ids == "skewed":
        ids = rng.zipf(1.2, 5_000) % 50_000
    ids = np.array(ids, np.uint32)
    codes = token_files.TokenCodes(token_files.pack(ids))
    places = rng.integers(0, len(ids), 200)
    assert codes.take(np.arange(len(ids))).tolist() == codes.take_all().tolist() == ids.tolist()
    assert codes.take(places).tolist() == ids[places].tolist()


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_files_give_back_every_document(spark, tmp_path, monkeypatch, tokenizer_json):
    monkeypatch.setattr(token_files, "SEGMENT", 300)
    rng = random.Random(4)
    alphabet = ["it's", "word", "Wort,", "(x).", "...", " ", "\n", "\t\t", "²3", "a_b", "\x1c", "\x1c!", "語", "é", "12.5", " ", "<|endoftext|>", "! ", "I'll"]
    texts = {i: "".join(rng.choice(alphabet) + rng.choice(["", " ", "  "]) for _ in range(rng.choice([0, 1, 40, 900]))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "a" * 50_000, -5: "same", 2**60 + 1: "same"}
    rows = [(i, t, 7, b"x") for i, t in texts.items()] + [(100, None, 7, b"x"), (None, "no id", 7, b"x"), (None, "nor here", 7, b"x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long, codes binary").repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    got = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None] + sorted([*texts, 100])
    every, at = [], 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (at, len(ids)) and ids[-1] == 0
        if r.doc_id is not None:
            assert ids[:-1] == tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        every += ids
        at += len(ids)
    places = [rng.randrange(len(every)) for _ in range(100)] + [0, len(every) - 1]
    wanted = spark.createDataFrame([(p,) for p in [*places, None, -1, len(every)]], "p long")
    found = {r.position: r.token for r in token_files.tokens_at(wanted, path).collect()}
    assert found == {p: every[p] for p in places}


def test_plain_words_are_encoded_by_the_model_alone(tokenizer_json):
    letters = [chr(c) for c in range(0x250) if chr(c).isalpha() and chr(c) not in "ªµº"]
    rng = random.Random(6)
    text = " ".join(["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(3_000)] + letters)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    words = token_files._WordIds(tokenizer_json)
    words.tokenizer = None  # whole texts need it, plain words do not
    assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    # One that rewrites texts first is asked for every word.
    tokenizer.normalizer = normalizers.Lowercase()
    words = token_files._WordIds(tokenizer.to_str())
    assert np.frombuffer(words.encode("Some WORDS"), "<u4").tolist() == tokenizer.encode("some words", add_special_tokens=False).ids


def test_token_files_without_documents(spark, tmp_path, tokenizer_json):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_json)
    assert token_files.read_documents(spark, path).count() == 0
    assert token_files.tokens_at(spark.range(3), path).count() == 0


# Filter audit ---------------------------------------------------------------------


def test_positional_counts():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 4, 1000):
        words = rng.integers(0, 2**32, n, dtype=np.uint64)
        assert filter_audit.positional_counts(words).tolist() == [int((words >> np.uint64(b) & np.uint64(1)).sum()) for b in range(32)]


def _failures(rows):
    """The filters that each row fails, checked row by row."""
    failed = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words)}
        own["C"] = 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)
        own["D"] = bool(re.search(r"[#$%&*|]", text))
        own["E"] = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        failed.append({f for f, bad in own.items() if bad})
    return failed


def test_filter_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(6)
    rows = [(None, "no id", "web"), (None, "no id", "web"), (1, None, None), (2, "", ""), (3, "  x", "web"), (3, "  x", "web")]
    for i in range(10, 130):
        n, kinds = rng.choice([(150, 400), (250, 400), (250, 60)])
        words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
        words += ["Up" * 20] * rng.choice([0, 0, 1]) + ["a&b"] * rng.choice([0, 0, 1])
        rows.append((i, rng.choice([" ", "\n\t "]).join(words), rng.choice(["web", "books"])))
    rows += [(i + 200, rows[i][1], "books") for i in range(10, 50)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in rows if i and rng.random() < 0.7] + [(None, 1, 1)]
    quality, toxic = ({i for i, *v in labels if i and v[k] == 1} for k in (0, 1))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, part string, fails int").repartition(4)
    audit = filter_audit.audit_orders(
        filter_audit.survivors(filter_audit.filter_failures(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    )
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit.collect()}
    failed, expected = _failures(rows), {}
    for part in ("", "web", "books"):
        mine = [(r[0], f) for r, f in zip(rows, failed, strict=True) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed_by[name] += len(out)
                redundant = sum(name in f for _, f in mine) - len(out)
                alone = sum(f == {name} for _, f in mine)
                good, bad = (sum(i in ids for i, _ in out) for ids in (quality, toxic))
                expected[part, "".join(order), step] = (len(left), len(out), redundant, alone, good, bad)
        for key in [k for k in expected if k[0] == part]:
            expected[key] += (removed_by[key[1][key[2] - 1]],)
    assert got == expected


def test_filter_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.survivors(filter_audit.filter_failures(docs), labels)).count() == 0


# Conversation repair --------------------------------------------------------------


def _search(turns):
    """Cheapest (cost, edits, repaired turns) of all sequences of edits with at most two turns put in at a place.

    ``turns`` holds (role, text, must_go, truncated).
    """
    legal = re.compile(r"(s?(ua)+)?\Z")
    best = None
    options = ["D", "K", "Ru", "Ra"]
    gaps = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    for choice in product(options, repeat=len(turns)):
        if any(t[2] and c != "D" for t, c in zip(turns, choice, strict=True)):
            continue
        for puts in product(gaps, repeat=len(turns) + 1):
            cost, edits, out = 0, "", []
            for i, put in enumerate(puts):
                cost, edits = cost + 5 * len(put), edits + "I" * len(put)
                out += [({"u": "user", "a": "assistant"}[r], "") for r in put]
                if i < len(turns):
                    role, text, _, cut = turns[i]
                    cost += {"D": 2, "K": 5 * cut, "Ru": 1 + 5 * cut, "Ra": 1 + 5 * cut}[choice[i]]
                    edits += choice[i][0]
                    if choice[i] != "D":
                        out.append(({"K": role, "Ru": "user", "Ra": "assistant"}[choice[i]], text))
            if legal.match("".join(r[:1] or "-" for r, _ in out)) and (best is None or (cost, edits) < best[:2]):
                best = (cost, edits, out)
    return best


def test_repairs_are_the_cheapest_of_all(spark):
    # Made-up turns.
    rng = random.Random(7)
    rows = [(900, None, None, None), (901, 3, "user", " \n"), (902, 1, "other", "Eh?"), (None, 1, "user", "Lost.")]
    for conv in range(60):
        for turn in range(rng.randrange(1, 5)):
            role = rng.choice(["user", "assistant", "system", "tool", "user", "assistant"])
            text = rng.choice(["Yes.", "No!", "Cut off", "Why? \t", "", "So."])
            rows.append((conv, rng.choice([turn, turn, turn + 3]), role, text))
    rows = [r for i, r in enumerate(rows) if (r[0], r[1]) not in {(q[0], q[1]) for q in rows[:i]}]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, same int").repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*range(60), 900, 901, 902, 999]], "conv_id long")
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns, ids).collect()}
    assert sorted(got) == [*range(60), 900, 901, 902, 999]
    repaired = conversation_repair.repaired_turns(turns, conversation_repair.find_repairs(turns)).orderBy("conv_id", "place").collect()
    for conv in got:
        mine = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        seen, said, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, _, role, text in mine:
            end = text.strip(" \t\n\x0b\x0c\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            said.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        cost, edits, out = _search(said)
        numbers = {t for known, t, *_ in mine if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [r[:1] for _, _, r, _ in mine]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert tuple(got[conv]) == (conv, gaps, *counts.values(), illegal, cost, edits, digest), said
        assert [(r.role, r.text) for r in repaired if r.conv_id == conv] == out


def test_turns_are_put_in_where_that_is_cheapest(monkeypatch):
    monkeypatch.setattr(conversation_repair, "INSERT", 1)
    monkeypatch.setattr(conversation_repair, "REROLE", 3)
    kinds = [conversation_repair._ways(initial, False, False) for initial in "sua"]
    monkeypatch.setattr(conversation_repair, "_KINDS", kinds)
    system_user_user_assistant = bytes([0, 1, 1, 2])
    assert conversation_repair.cheapest_edits.__wrapped__(system_user_user_assistant) == (1, "KKIKK")


def test_long_conversations_take_linear_memory():
    kinds = bytes(random.Random(8).choices([4, 8, 5, 9, 6], k=20_000))
    cost, edits = conversation_repair.cheapest_edits(kinds)
    assert len(edits) - edits.count("I") == len(kinds) and cost > 0
    half = conversation_repair.cheapest_edits(kinds[:10_000])[0]
    assert half < cost


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_report(turns, turns.select("conv_id")).count() == 0
    assert conversation_repair.repair_report(turns, spark.range(2).select(F.col("id").alias("conv_id"))).count() == 2
