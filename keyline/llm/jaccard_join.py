"""Near-duplicate documents: an exact Jaccard self-join over sets of word shingles.

The sets are written as sequences in one global order, rarest shingles first.
Two sets that are similar enough must then share one of their first elements,
so documents meet under those.  A prefix tree over the sequences verifies the
candidates of one document together: sets that begin alike share the overlap
counted so far, and a branch ends as soon as the elements left cannot reach the
overlap that is needed.

A large group of near copies would give a quadratic number of pairs.  Only
membership in a group is wanted, so each document first meets one or two pivots
of its buckets, and the full comparison is kept for buckets whose documents are
not connected by then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keyline.llm.tables import COUNTER_PARTS, components, counter_parts, likely_in, stored, summed_counters, tidy, whole_groups
from keyline.llm.wordhash import shingle_hashes

# Counters of the frequency sketch; they set the order only, never the result.
SKETCH_BITS = 20
# Bits of a small set's bitmap; a larger set has about one for each element.
PARITY_BITS = 2048
_FOLDED_BITS = 2048
# Documents of a bucket that one task compares with each other.
BLOCK_ROWS = 1024
# Sets that one task compares with a popular pivot.
_PIVOT_ROWS = 4096


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _frequency_classes(documents: DataFrame) -> np.ndarray:
    """For every sketch slot, twice the logarithm of the number of sets that use it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for hashes in shingle_hashes(batch["text"].tolist()):
                np.add.at(total, _slot(np.unique(hashes)), 1)
        if total.any():
            yield from counter_parts(total, 0)

    total = 1 + summed_counters(documents.select("text").mapInPandas(tidy(count), COUNTER_PARTS), 1 << SKETCH_BITS)[0]
    return (2 * np.log2(total)).astype(np.uint8)


def _ordered(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The distinct shingles in the global order: seven bits of frequency class, then the hash."""
    return np.unique((classes[_slot(hashes)].astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8)))


def _described(documents: DataFrame, classes: Broadcast, percent: int) -> DataFrame:
    """Per document its set's size, fingerprint, parity bitmap and first elements.

    The first elements are as many as any linked set must share one of.  Of
    equal sets within one task only the first carries them.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = []
            for doc_id, hashes in zip(batch["doc_id"], shingle_hashes(batch["text"].tolist()), strict=True):
                tokens = _ordered(hashes, classes.value)
                n, mark = len(tokens), hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()
                if not n or mark in seen:
                    rows.append((doc_id, n, mark, None, None))
                    continue
                seen.add(mark)
                first = tokens[: n - -(-n * percent // 100) + 1]
                rows.append((doc_id, n, mark, _parity(tokens), first.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "mark", "parity", "first"])

    return documents.select("doc_id", "text").mapInPandas(
        tidy(build), "doc_id long, n long, mark binary, parity binary, first array<long>"
    )


def _full_sets(documents: DataFrame, ids: DataFrame, classes: Broadcast) -> DataFrame:
    """The ordered sets (doc, tokens) of some documents, made again from their texts."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [_ordered(h, classes.value).view(np.int64) for h in shingle_hashes(batch["text"].tolist())]
            yield pd.DataFrame({"doc": batch["doc_id"], "tokens": sets})

    return likely_in(documents.select("doc_id", "text"), "doc_id", ids).mapInPandas(tidy(build), "doc long, tokens array<long>")


def _parity(tokens: np.ndarray) -> bytes:
    """A bit per hash slot, set if an odd number of elements falls there.

    Two bitmaps differ in at most as many bits as the sets have elements apart.
    """
    bits = max(PARITY_BITS, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(bitmaps: pd.Series, bits: int) -> np.ndarray:
    """Bitmaps of at least ``bits`` bits, folded to that size: one row of words each."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, bits // 64), axis=0) for b in bitmaps])


def _close_enough(pairs: DataFrame, percent: int) -> DataFrame:
    """Drop candidate pairs whose bitmaps show that they are too far apart."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bits = 8 * np.minimum(rows["pa"].map(len), rows["pb"].map(len))
            for size, part in rows.groupby(bits):
                apart = np.bitwise_count(_folded(part["pa"], size) ^ _folded(part["pb"], size)).sum(axis=1, dtype=np.int64)
                sizes = (part["na"] + part["nb"]).to_numpy()
                yield part[(sizes - apart) * (100 + percent) >= 2 * percent * sizes][["a", "b"]]

    return pairs.mapInPandas(tidy(keep), "a long, b long")


def _links(pairs: DataFrame, documents: DataFrame, sets: DataFrame, classes: Broadcast, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, verified exactly."""
    small = sets.where("first is not null").select("doc_id", "n", "parity")
    near = stored(
        _close_enough(
            pairs.join(small.toDF("a", "na", "pa"), "a").join(small.toDF("b", "nb", "pb"), "b"), percent
        ),
        "near",
    )
    ids = near.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    full = stored(_full_sets(documents, ids, classes), "full-sets")
    turns = near.groupBy("a").agg(F.ceil(F.count("*") / _PIVOT_ROWS).cast("int").alias("turns"))
    members = (
        near.join(turns, "a")
        .withColumn("turn", F.pmod(F.xxhash64("b"), "turns").cast("int"))
        .join(full.withColumnRenamed("doc", "b"), "b")
        .select("a", "turn", "b", "tokens")
    )
    probes = turns.join(full.withColumnRenamed("doc", "a"), "a").select(
        "a",
        F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"),
        F.lit(None).cast("long").alias("b"),
        "tokens",
    )
    return (
        probes.unionByName(members)
        .repartition("a", "turn")
        .sortWithinPartitions("a", "turn", F.col("b").isNotNull(), "tokens")
        .mapInPandas(tidy(lambda batches: _walk_tree(batches, percent)), "a long, b long")
    )


def _walk_tree(batches: Iterator[pd.DataFrame], percent: int, step: int = 128) -> Iterator[pd.DataFrame]:
    """Compare every probe set with the prefix tree of the sets that follow it.

    The sets come in lexicographic order, which is the order of a depth-first
    walk: the tokens shared with the set before are the part of the path that
    stays.  Overlaps are kept per ``step`` tokens of the path.
    """
    probe = last = np.empty(0, np.int64)
    path: list[int] = []
    for rows in batches:
        found = []
        for a, b, tokens in zip(rows["a"], rows["b"], rows["tokens"], strict=True):
            tokens = np.asarray(tokens, dtype=np.int64)
            if pd.isna(b):
                probe, last, path = tokens, np.empty(0, np.int64), []
                continue
            size = min(len(last), len(tokens))
            differ = last[:size] != tokens[:size]
            shared = int(differ.argmax()) if differ.any() else size
            path, last = path[: shared // step], tokens
            need = percent * (len(probe) + len(tokens))
            while True:
                depth = min(len(path) * step, len(tokens))
                overlap = path[-1] if path else 0
                left = min(len(tokens) - depth, len(probe) - (np.searchsorted(probe, tokens[depth - 1], "right") if depth else 0))
                if (overlap + left) * (100 + percent) < need:
                    break
                if depth == len(tokens):
                    found.append((a, int(b)))
                    break
                piece = tokens[depth : depth + step]
                at = np.minimum(np.searchsorted(probe, piece), len(probe) - 1)
                path.append(overlap + int((probe[at] == piece).sum()))
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _unconnected_pairs(buckets: DataFrame, group: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All possible links between documents of one bucket that no link connects yet."""
    token = W.partitionBy("token")
    mixed = (
        buckets.join(group.toDF("doc", "component"), "doc", "left")
        .withColumn("component", F.coalesce("component", "doc"))
        .withColumn("mixed", F.min("component").over(token) != F.max("component").over(token))
        .where("mixed")
        .withColumn("block", F.floor((F.row_number().over(token.orderBy("n", "doc")) - 1) / BLOCK_ROWS).cast("int"))
        .withColumn("last", F.max("block").over(token))
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"doc": rows["doc_id"], "parity": [x.tobytes() for x in _folded(rows["parity"], _FOLDED_BITS)]})

    small = sets.where("first is not null").select("doc_id", "parity").mapInPandas(fold, "doc long, parity binary")
    keys = ["token", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            group = (rows[keys] != rows[keys].shift()).any(axis=1).cumsum().to_numpy()
            n, doc, part, block = (rows[c].to_numpy() for c in ("n", "doc", "component", "block"))
            across = (rows["low"] != rows["high"]).to_numpy()
            bits = np.frombuffer(b"".join(rows["parity"]), np.uint64).reshape(len(rows), -1)
            i = np.arange(len(rows))
            for shift in range(1, len(rows)):
                i = i[i < len(rows) - shift]
                i = i[group[i] == group[i + shift]]
                if not len(i):
                    break
                j = i + shift
                ok = (part[i] != part[j]) & (~across[i] | (block[i] != block[j]))
                ok &= 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
                x, y = i[ok], j[ok]
                apart = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
                ok = (n[x] + n[y] - apart) * (100 + percent) >= 2 * percent * (n[x] + n[y])
                if ok.any():
                    yield pd.DataFrame({"a": doc[x[ok]], "b": doc[y[ok]]})

    return (
        mixed.join(small, "doc")
        .select(*keys, "block", "doc", "n", "component", "parity")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(tidy(compare), "a long, b long")
        .distinct()
    )


def _can_link(other: str, percent: int) -> Column:
    """Whether two sets can link whose first common element is the one at hand.

    Both then have at most the elements from there on in common.
    """
    size = F.col("n") + F.col(f"{other}.n")
    left = F.least(F.col("n") - F.col("place"), F.col(f"{other}.n") - F.col(f"{other}.place"))
    return F.coalesce(left * (100 + percent) >= percent * size, F.lit(False))


def _similar_size(less: str, more: str, percent: int) -> Column:
    """Whether a bucket holds another set of a size that allows a link."""
    down = 100 * F.col(f"{less}.n") >= percent * F.col("n")
    up = 100 * F.col("n") >= percent * F.col(f"{more}.n")
    return F.coalesce(down, F.lit(False)) | F.coalesce(up, F.lit(False))


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents connected by Jaccard similarities of ``percent`` or more.

    ``documents`` needs ``doc_id`` (unique integers) and ``text``; other columns
    are ignored.  A document's set holds its distinct five-word shingles; fewer
    words form one shingle, and a null or blank text an empty set that links
    with nothing.  Returns one row per document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links reach.
    """
    classes = documents.sparkSession.sparkContext.broadcast(_frequency_classes(documents))
    sets = stored(_described(documents, classes, percent), "sets")
    # Equal sets have one representative.
    first = sets.where("first is not null").groupBy("mark").agg(F.min("doc_id").alias("doc"))
    copies = stored(sets.select("doc_id", "n", "mark").join(first, "mark", "left").drop("mark"), "copies")
    token = W.partitionBy("token")
    by_size = token.orderBy("n", "doc")
    met = (
        sets.select(F.col("doc_id").alias("doc"), "n", F.posexplode("first").alias("place", "token"))
        .withColumn("uses", F.count("*").over(token))
        .withColumns({side: f(F.struct("n", "place")).over(by_size) for side, f in (("less", F.lag), ("more", F.lead))})
        .where(_can_link("less", percent) | _can_link("more", percent) | ((F.col("uses") > 2) & _similar_size("less", "more", percent)))
    )
    buckets = stored(
        met.select("token", "doc", "n").join(copies.where("doc_id = doc").select("doc"), "doc", "left_semi"), "buckets"
    )
    orders = {"one": F.xxhash64("doc"), "each": F.xxhash64("doc", "token")}
    pairs = (
        buckets.withColumns({k: F.min(F.struct(v.alias("turn"), "doc", "n")).over(token) for k, v in orders.items()})
        .select("doc", "n", F.explode(F.array("one", "each")).alias("p"))
        .where("p.doc != doc")
        .where(100 * F.least("n", "p.n") >= percent * F.greatest("n", "p.n"))
        .select(F.col("p.doc").alias("a"), F.col("doc").alias("b"))
        .distinct()
    )
    links = stored(_links(pairs, documents, sets, classes, percent), "links")
    rest = stored(_unconnected_pairs(buckets, components(links), sets, percent), "rest")
    links = links.unionByName(_links(rest, documents, sets, classes, percent))
    group = components(links).toDF("doc", "component")
    # The representative of a group of copies is its smallest document only within the tasks
    # that stored it, so the smallest member of each component is taken from all documents.
    named = copies.join(group, "doc", "left").withColumn("component", F.coalesce("component", "doc", "doc_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
