"""Removal of long passages that occur more than once, in one text or across texts.

A passage of ``length`` bytes is the start of a suffix.  Sorting all suffixes of
a corpus would cost far more than reading it, so suffixes are first keyed by
the smallest letter group in their first ``length`` bytes: equal passages have
equal keys, and most keys occur once.  Runs of suffixes under one key that are
equal as a whole are settled by a count.  The suffixes of the remaining runs are
sorted: sampled splitters spread them over tasks by their leading tokens, each
task sorts its own by multikey quicksort, and neighbours are compared, also
across the borders of tasks.  Sorting includes the position, so that a passage
with very many copies spreads over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.tables import split_by, stored, tidy
from keyline.llm.wordhash import mix

GROUP_BYTES = 64
# Suffixes hashed together, which bounds a task's arrays; positions within must fit 20 bits.
_PIECE = 1 << 17
_PLACE = np.uint64((1 << 20) - 1)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SMALL = 4096


class _Hashes:
    """Hashes of any substring of the pieces that are read for passages of ``length``, from running sums."""

    def __init__(self, length: int) -> None:
        size = max(2 * _PIECE, _PIECE + length)
        self.powers = []
        for base in _BASES:
            up, down = (
                np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, dtype=np.uint64))])
                for b in (base, pow(base, -1, 1 << 64))
            )
            self.powers.append((up, down))
        self.codes = mix(np.arange(1, 257, dtype=np.uint64))

    def sums(self, data: np.ndarray, which: int) -> np.ndarray:
        terms = self.codes[data] * self.powers[which][0][: len(data)]
        return np.concatenate([[np.uint64(0)], np.cumsum(terms)])

    def of(self, sums: np.ndarray, which: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((sums[stop] - sums[start]) * self.powers[which][1][start])


def _pieces(texts: list[str | None], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of several texts together: (bytes, text index, offset in the text and begin of each part).

    Long texts are cut so that every suffix start falls into one part, with the
    bytes that its passage needs behind it.
    """
    parts, size = [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        for offset in range(0, len(data) - length + 1, _PIECE):
            part = data[offset : offset + _PIECE + length - 1]
            if size + len(part) > 2 * _PIECE and parts:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((i, offset, part))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    begins = np.cumsum([0, *(len(p) for _, _, p in parts)])
    data = np.frombuffer(b"".join(p for _, _, p in parts), dtype=np.uint8)
    return data, np.array([i for i, _, _ in parts]), np.array([o for _, o, _ in parts]), begins


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _runs(documents: DataFrame, length: int) -> DataFrame:
    """Runs of neighbouring suffixes under one key.

    ``one`` and ``two`` are hashes of all bytes that the run's passages cover,
    ``before`` and ``after`` of the bytes on either side of the key's letter
    group.  Each passage holds one of those sides whole: the first ``early``
    passages of the run the one before, the others the one after.
    """
    side = (length - GROUP_BYTES) // 2

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes(length)
        for rows in batches:
            ids = rows["doc_id"].to_numpy()
            for data, text, offset, begins in _pieces(rows["text"].tolist(), length):
                sums = [hashes.sums(data, k) for k in (0, 1)]
                at = np.arange(len(data) - GROUP_BYTES + 1)
                groups = hashes.of(sums[0], 0, at, at + GROUP_BYTES)
                # The leftmost of the smallest groups of each passage.
                packed = (groups & ~_PLACE) | at.astype(np.uint64)
                place = (_window_minimum(packed, length - GROUP_BYTES + 1) & _PLACE).astype(np.int64)
                part = np.repeat(np.arange(len(text)), np.diff(begins))[: len(place)]
                inside = np.arange(len(place)) + length <= begins[part + 1]
                start = np.flatnonzero(inside & np.r_[True, (place[1:] != place[:-1]) | (part[1:] != part[:-1])])
                last = np.flatnonzero(inside & np.r_[(place[1:] != place[:-1]) | (part[1:] != part[:-1]) | ~inside[1:], True])
                stop, middle = last + length, place[start]
                before = np.maximum(middle - side, 0)
                after = np.minimum(middle + GROUP_BYTES + side, len(data))
                yield pd.DataFrame(
                    {
                        "key": groups[place[start]].view(np.int64),
                        "one": hashes.of(sums[0], 0, start, stop).view(np.int64),
                        "two": hashes.of(sums[1], 1, start, stop).view(np.int64),
                        "before": hashes.of(sums[0], 0, before, middle).view(np.int64).astype(np.int32),
                        "after": hashes.of(sums[0], 0, middle + GROUP_BYTES, after).view(np.int64).astype(np.int32),
                        "early": np.clip(middle - side - start + 1, 0, last - start + 1),
                        "doc_id": ids[text[part[start]]],
                        "start": offset[part[start]] + start - begins[part[start]],
                        "uses": last - start + 1,
                    }
                )

    return documents.select("doc_id", "text").mapInPandas(
        tidy(build), "key long, one long, two long, before int, after int, early long, doc_id long, start long, uses long"
    )


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Order of the columns of ``tokens``, compared by the first row, then the next.

    Each turn splits a range in three around a pivot of one token; only the
    equal part goes on to the next token.  Short ranges are sorted at once.
    """
    order = np.arange(tokens.shape[1])
    todo = [(0, len(order), 0)]
    while todo:
        low, high, depth = todo.pop()
        if high - low < 2 or depth == len(tokens):
            continue
        part = order[low:high]
        if high - low <= _SMALL:
            order[low:high] = part[np.lexsort(tokens[depth:, part][::-1])]
            continue
        token = tokens[depth, part]
        pivot = np.partition(token[:: max(1, len(token) // 99)], 49)[49]
        less, more = token < pivot, token > pivot
        order[low:high] = np.concatenate([part[less], part[~less & ~more], part[more]])
        a, b = low + int(less.sum()), high - int(more.sum())
        todo += [(low, a, depth), (a, b, depth + 1), (b, high, depth)]
    return order


def _by_document(runs: DataFrame) -> DataFrame:
    """Runs of neighbouring starts (doc_id, start, uses) as two arrays for each document."""
    found = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "uses")).alias("runs"))
    return found.select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.uses").alias("uses"))


def _as_runs(starts: DataFrame) -> DataFrame:
    """Single starts (doc_id, start) with neighbours joined to runs (doc_id, start, uses)."""
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("start"))
    runs = starts.withColumn("run", F.col("start") - place).groupBy("doc_id", "run")
    return runs.agg(F.min("start").alias("start"), F.count("*").alias("uses")).drop("run")


def _repeated_suffixes(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Starts of repeated passages within the runs (doc_id, start, uses): (doc_id, start)."""
    wanted = _by_document(runs)
    texts = split_by(documents.select("doc_id", "text"), "doc_id", wanted.select("doc_id"))[0]

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, half, held, size = _Hashes(length), length // 2, [], 0
        for rows in batches:
            for doc_id, text, starts, uses in zip(rows["doc_id"], rows["text"], rows["starts"], rows["uses"], strict=True):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
                for start, end in zip(starts.tolist(), (starts + uses).tolist(), strict=True):
                    for begin in range(start, end, _PIECE):
                        at = np.arange(min(_PIECE, end - begin))
                        sums = hashes.sums(data[begin : begin + len(at) + length - 1], 0)
                        lead = hashes.of(sums, 0, at, at + half)
                        rest = hashes.of(sums, 0, at + half, at + length)
                        held.append(np.stack([lead.view(np.int64), rest.view(np.int64), np.full(len(at), doc_id), begin + at]))
                        size += len(at)
                        if size >= _PIECE:
                            yield pd.DataFrame(np.concatenate(held, axis=1).T, columns=columns)
                            held, size = [], 0
        if held:
            yield pd.DataFrame(np.concatenate(held, axis=1).T, columns=columns)

    columns = ["lead", "rest", "doc_id", "start"]
    listed = texts.join(wanted, "doc_id").mapInPandas(tidy(suffixes), "lead long, rest long, doc_id long, start long")

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket = pd.concat([pd.DataFrame(columns=columns, dtype=np.int64), *batches], ignore_index=True)
        if not len(bucket):
            return
        tokens = bucket[["lead", "rest"]].to_numpy().T
        order = multikey_quicksort(tokens)
        same = (tokens[:, order[1:]] == tokens[:, order[:-1]]).all(axis=0)
        again = np.r_[False, same] | np.r_[same, False]
        # The first and last suffix may continue in the buckets beside this one.
        edge = np.zeros(len(order), dtype=bool)
        edge[[0, -1]] = True
        keep = again | edge
        found = bucket.iloc[order[keep]].assign(again=again[keep], edge=edge[keep])
        found.loc[~found["edge"], ["lead", "rest"]] = 0  # only edges are compared again
        yield found

    marked = stored(
        listed.repartitionByRange(*columns).mapInPandas(
            tidy(neighbours), "lead long, rest long, doc_id long, start long, again boolean, edge boolean"
        ),
        "neighbours",
    )
    across = marked.where("edge").groupBy("lead", "rest").agg(F.count("*").alias("n")).where("n > 1")
    return marked.where("again").select("doc_id", "start").unionByName(
        marked.where("edge and not again").join(across, ["lead", "rest"], "left_semi").select("doc_id", "start")
    )


def remove_repeats(documents: DataFrame, length: int = 400, as_text: bool = False) -> DataFrame:
    """Cut every passage of ``length`` bytes that also starts anywhere else.

    ``documents`` needs ``doc_id`` (unique) and ``text``; a null text counts as
    empty.  Passages are judged on the input, overlapping ones included, and
    every occurrence goes.  Returns ``doc_id``, ``kept`` (the bytes left),
    ``n_bytes``, ``n_removed`` and ``n_spans``, the number of separate cuts.
    With ``as_text``, ``kept`` is a string: a cut can fall inside a character,
    and what is left of it goes too.
    """
    # Counts are stored before they are joined: Spark splits the hot keys of a join only if its
    # sides come straight from a shuffle.
    runs = stored(_runs(documents, length), "runs")
    keys = stored(runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-keys")
    again = stored(split_by(runs, "key", keys)[0].join(keys, "key", "left_semi"), "repeated-runs")
    whole = stored(again.groupBy("one", "two", "uses").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "equal-runs")
    settled = again.join(whole, ["one", "two", "uses"], "left_semi").select("doc_id", "start", "uses")
    # A passage of a run that is unique as a whole can recur inside any run of its key, so of
    # the settled runs one copy each takes part in the sorting.
    open_keys = stored(again.join(whole, ["one", "two", "uses"], "left_anti").select("key").distinct(), "open-keys")
    one_each = stored(
        again.groupBy("key", "one", "two", "uses")
        .agg(F.min(F.struct("doc_id", "start", "before", "after", "early")).alias("first"))
        .select("key", "uses", "first.*"),
        "distinct-runs",
    ).join(open_keys, "key", "left_semi")
    # Of these, only passages whose whole side stands beside the same letter group elsewhere.
    for side in ("before", "after"):
        met = one_each.groupBy("key", side).agg(F.count("*").alias("n")).where("n > 1")
        met = stored(met.select("key", side, F.lit(True).alias(f"met_{side}")), f"met-{side}")
        one_each = one_each.join(met, ["key", side], "left")
    begin = F.when(F.col("met_before"), F.lit(0)).otherwise(F.col("early"))
    end = F.when(F.col("met_after"), F.col("uses")).otherwise(F.col("early"))
    one_each = one_each.select("doc_id", (F.col("start") + begin).alias("start"), (end - begin).alias("uses")).where("uses > 0")
    single = _as_runs(_repeated_suffixes(documents, one_each, length))
    spans = stored(_by_document(settled.unionByName(single)), "spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for doc_id, text, starts, uses in zip(rows["doc_id"], rows["text"], rows["starts"], rows["uses"], strict=True):
                data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                if starts is not None:
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + uses + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                cuts = int((gone & ~np.r_[False, gone[:-1]]).sum())
                kept = data[~gone].tobytes()
                out.append((doc_id, kept.decode("utf-8", "ignore") if as_text else kept, len(data), int(gone.sum()), cuts))
            yield pd.DataFrame(out, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = "string" if as_text else "binary"
    schema = f"doc_id long, kept {kind}, n_bytes long, n_removed long, n_spans long"
    touched, clean = split_by(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", spans.select("doc_id"))
    zero = F.lit(0).cast("long")
    return touched.join(spans, "doc_id", "left").mapInPandas(tidy(cut), schema).unionByName(
        clean.select(
            "doc_id",
            F.col("text").cast(kind).alias("kept"),
            F.octet_length("text").cast("long").alias("n_bytes"),
            zero.alias("n_removed"),
            zero.alias("n_spans"),
        )
    )
