"""Benchmark passages inside documents, found although some words were changed.

An edit breaks at most as many groups of adjacent words as a group has words.
A passage within the allowed edits therefore keeps a known number of its item's
groups, close together.  Every place that holds so many is verified with the
exact edit distance, so no passage is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.tables import tidy
from keyline.llm.wordhash import chunks, hash_words, mix

# Items that one pass over the documents looks for.
ITEMS_PER_PASS = 20_000
GRAM_WORDS = 3
# Pairs of a word group in a text and an item with that group, handled at a time.
PAIRS = 2_000_000
_FILTER_BITS = 22
_WORDS = np.full(256, 32, dtype=np.uint8)
_WORDS[128:] = np.arange(128, 256)
_WORDS[48:58] = np.arange(48, 58)
_WORDS[65:91] = _WORDS[97:123] = np.arange(97, 123)


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + len(out)])
    return out


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn some part of ``text`` into ``item``, and where that part ends."""
    row = np.zeros(len(text) + 1, dtype=np.int64)
    steps = np.arange(len(text) + 1)
    best = np.empty_like(row)
    for i, same in enumerate(item[:, None] == text, 1):
        best[0] = i
        np.minimum(row[1:], row[:-1] - same, out=best[1:])
        best[1:] += 1
        row = np.minimum.accumulate(best - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class _Items:
    """The items of one pass: their words, and which items hold a group of words."""

    def __init__(self, ids: list[int], texts: list[str], similarity: float) -> None:
        self.ids, self.words = [], []
        for item, text in zip(ids, texts, strict=True):
            words = hash_words(_WORDS[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)])[0]
            if len(words):
                self.ids.append(item)
                self.words.append(words)
        self.lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        self.edits = ((1 - similarity) * self.lengths + 1e-9).astype(np.int64)
        # Groups are as long as they can be with one left whole after all edits.
        sizes = np.ones_like(self.lengths)
        for size in range(2, GRAM_WORDS + 1):
            sizes[self.lengths - size + 1 > size * self.edits] = size
        self.least = np.maximum(1, self.lengths - sizes + 1 - sizes * self.edits)
        self.groups = []
        for size in np.unique(sizes).tolist():
            of = np.flatnonzero(sizes == size)
            grams = [np.unique(_grams(self.words[i], size)) for i in of]
            holders, grams = np.repeat(of, [len(g) for g in grams]), np.concatenate(grams)
            order = np.argsort(grams, kind="stable")
            known = np.zeros(1 << _FILTER_BITS, dtype=bool)
            known[self.slot(grams)] = True
            self.groups.append((size, known, grams[order], holders[order]))

    @staticmethod
    def slot(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def places(self, words: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Parts of the texts that hold enough groups of an item: (text, item, first word, end)."""
        for size, known, grams, holders in self.groups:
            here = _grams(words, size)
            at = np.flatnonzero(known[self.slot(here)])
            first, end = np.searchsorted(grams, here[at]), np.searchsorted(grams, here[at], "right")
            text = np.searchsorted(cuts, at, "right")
            held = (end > first) & (at + size <= cuts[text])
            at, text, first, count = at[held], text[held], first[held], (end - first)[held]
            if not len(at):
                continue
            # Texts stay whole.
            turn = np.cumsum(count)[np.searchsorted(text, text, "right") - 1] // PAIRS
            for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(turn)) + 1):
                n = count[some]
                item = holders[np.repeat(first[some] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                order = np.argsort(item, kind="stable")
                item, place, of = item[order], np.repeat(at[some], n)[order], np.repeat(text[some], n)[order]
                i = np.arange(len(item))
                last = i + self.least[item] - 1
                i, last = i[last < len(item)], last[last < len(item)]
                reach = self.lengths[item[i]] + self.edits[item[i]]
                close = (item[i] == item[last]) & (of[i] == of[last]) & (place[last] + size - place[i] <= reach)
                i, last, reach = i[close], last[close], reach[close]
                if not len(i):
                    continue
                item, of = item[i], of[i]
                begin = np.maximum(np.where(of > 0, cuts[of - 1], 0), place[last] + size - reach)
                end = np.minimum(cuts[of], place[i] + reach)
                # Overlapping parts are read as one.
                new = (np.diff(item) != 0) | (np.diff(of) != 0) | (begin[1:] > end[:-1])
                heads, tails = np.r_[True, new], np.r_[new, True]
                yield from zip(of[heads].tolist(), item[heads].tolist(), begin[heads].tolist(), end[tails].tolist(), strict=True)

    def search(self, words: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Items in the texts that end at ``cuts``: (text, item id, first word, last word, edits)."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for of, i, low, high in self.places(words, cuts):
            item, edits, part = self.words[i], int(self.edits[i]), words[low:high]
            # Each edit takes away one word at most.
            if best.get((of, i), (edits + 1,))[0] == 0 or np.isin(item, part).sum() < len(item) - edits:
                continue
            distance, end = edit_distance_within(item, part)
            if distance <= edits:
                last = low + end
                found = (distance, max(low, last - len(item)), last)
                best[of, i] = min(best.get((of, i), found), found)
        for (of, i), (distance, first, last) in best.items():
            begin = int(cuts[of - 1]) if of else 0
            yield of, self.ids[i], first - begin, last - begin, distance


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, first_word, end_word, edits).

    A document holds an item if some part of it differs in at most
    ``1 - similarity`` of the item's words; case and punctuation do not count.
    There is one row for each document and item, with the best place.  Items of
    fewer than five words are found as exact copies only, since one edit is more
    than a fifth of them.  Items without words and null texts hold nothing.
    Repeated items count once.
    """
    schema = "doc_id long, item_id long, first_word long, end_word long, edits long"
    spark = documents.sparkSession
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = spark.createDataFrame([], schema)
    for turn in range(passes):
        # A pass holds about ITEMS_PER_PASS items, however large the benchmark is.
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == turn).orderBy("item_id").collect()
        shared = spark.sparkContext.broadcast(
            _Items([r["item_id"] for r in rows], [r["text"] for r in rows], similarity)
        )

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for rows in batches:
                ids, out = rows["doc_id"].to_numpy(), []
                for first, data, ends in chunks(rows["text"].tolist()):
                    words, starts, _ = hash_words(_WORDS[data])
                    for text, *rest in shared.value.search(words, np.searchsorted(starts, ends)):
                        out.append((ids[first + text], *rest))
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "first_word", "end_word", "edits"], dtype="int64")

        found = found.unionByName(documents.select("doc_id", "text").mapInPandas(tidy(search), schema))
    return found
