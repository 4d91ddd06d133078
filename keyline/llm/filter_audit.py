"""What each filter of a chain removes, in every order that the filters could have.

Each document becomes a 32-bit truth table: bit S tells whether the document
survives when just the filters in set S are applied.  Adding up each bit over
all documents gives the survivors of all 32 sets at once, and every figure of
every order follows from these 32 numbers, without another look at the data.
The bits are added with carry-save adders: three words become one of sums and
one of carries, for all 32 positions together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.tables import stored

# Filter A is bit 0 of a set, B is bit 1, and so on.
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
# Per filter, the sets without it as a truth table.
_WITHOUT = [sum(1 << s for s in range(SETS) if not s >> f & 1) for f in range(len(FILTERS))]


def positional_counts(words: np.ndarray) -> np.ndarray:
    """For each of the 32 bit positions, how many of the words have a one there."""
    counts, weight = np.zeros(SETS, np.int64), 1
    words = words.astype(np.uint32)
    while len(words):
        carries = []
        while len(words) > 1:
            words = np.concatenate([words, np.zeros(-len(words) % 3, np.uint32)])
            a, b, c = words.reshape(3, -1)
            carries.append(a & b | (a ^ b) & c)
            words = a ^ b ^ c
        counts += weight * (words[0] >> np.arange(SETS, dtype=np.uint32) & 1).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def filter_failures(docs: DataFrame) -> DataFrame:
    """Which filters each document fails: (doc_id, part, fails), one row per input row.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; null texts and sources
    are empty, and other columns are ignored.  A document fails

    * A with under 200 words,
    * B if fewer than half of its words are distinct,
    * C if over 2 % of its characters are capital letters A to Z,
    * D if it holds one of ``#$%&*|``,
    * E if a document with a smaller ``doc_id`` has the same text.

    ``fails`` is a set of filters as bits.  Rows without ``doc_id`` never fail E
    and make no other row fail it.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    measured = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words.alias("words")
    )
    n_words, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    own = [n_words < 200, 100 * distinct < 50 * n_words, 100 * capitals > 2 * F.length("text"), F.col("text").rlike(r"[#$%&*|]")]
    bits = sum((F.when(failed, 1 << f).otherwise(0) for f, failed in enumerate(own)), F.lit(0))
    rows = stored(measured.select("doc_id", "part", bits.alias("own"), F.unhex(F.md5("text")).alias("same")), "filter-failures")
    # Each text's first document is joined by its own id, so a text with very many copies is no hot key.
    first = rows.where("doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    repeats = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    fails = F.col("own") + F.when(repeats, 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(first, ["doc_id", "same"], "left").select("doc_id", "part", fails.alias("fails"))


def survivors(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, the documents that survive each set of filters: (part, kept, good, toxic).

    The last three are arrays of 32 counts, for all documents, those with label
    ``quality`` 1 and those with label ``toxic`` 1.  Of repeated labels of one
    document, a 1 counts.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.expr("coalesce(quality = 1, false)")).alias("is_good"), F.max(F.expr("coalesce(toxic = 1, false)")).alias("is_toxic")
    )
    table = F.lit((1 << SETS) - 1)
    for f, sets in enumerate(_WITHOUT):
        table = table.bitwiseAND(F.when(F.col("fails").bitwiseAND(1 << f) > 0, sets).otherwise((1 << SETS) - 1))
    words = failures.join(marks, "doc_id", "left").select(
        "part", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("is_good", "is_toxic")), table.alias("table")
    )

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["part", "is_good", "is_toxic"]
        for batch in batches:
            groups = [(*key, positional_counts(rows.to_numpy())) for key, rows in batch.groupby(keys)["table"]]
            yield pd.DataFrame(groups, columns=[*keys, "counts"])

    partial = words.mapInPandas(added, "part string, is_good boolean, is_toxic boolean, counts array<long>")
    each = partial.select("part", "is_good", "is_toxic", F.posexplode("counts").alias("set", "n")).groupBy("part", "set")
    summed = each.agg(
        F.sum("n").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("is_good"), F.col("n"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("is_toxic"), F.col("n"))), F.lit(0)).alias("toxic"),
    )
    rows = summed.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("set", "kept", "good", "toxic"))).alias("sets"))
    return rows.select("part", "sets.kept", "sets.good", "sets.toxic")


def _shapley(kept: Column, f: int) -> Column:
    """What a filter removes, summed over all orders; each set comes first in some of them."""
    others = len(FILTERS) - 1
    before = [s for s in range(SETS) if not s >> f & 1]
    orders = {s: factorial(s.bit_count()) * factorial(others - s.bit_count()) for s in before}
    return sum((orders[s] * (kept[s] - kept[s | 1 << f]) for s in before), F.lit(0))


def audit_orders(survived: DataFrame) -> DataFrame:
    """Every step of every order of the filters, for each part: 600 rows a part.

    ``kept`` documents are left after the step and ``removed`` ones leave in
    it.  ``redundant`` ones fail its filter but had left before,
    ``unique_fails`` fail no other filter, and ``good_lost`` and ``toxic_lost``
    are the removed ones with these labels.  ``shapley`` is the sum of
    ``removed`` of the step's filter over all orders.
    """
    orders = []
    for order in permutations(range(len(FILTERS))):
        sets = [sum(1 << f for f in order[:n]) for n in range(len(order) + 1)]
        orders.append(F.struct(F.lit("".join(FILTERS[f] for f in order)).alias("name"), F.array(*map(F.lit, sets)).alias("sets")))
    kept = F.col("kept")
    shapley = F.array(*(_shapley(kept, f) for f in range(len(FILTERS))))
    steps = (
        survived.withColumn("by_filter", shapley)
        .withColumn("order", F.explode(F.array(*orders)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("before", F.col("order.sets")[F.col("step") - 1])
        .withColumn("after", F.col("order.sets")[F.col("step")])
        .withColumn("own", F.col("after") - F.col("before"))
    )

    def lost(counts: str) -> Column:
        return F.col(counts)[F.col("before")] - F.col(counts)[F.col("after")]

    return steps.select(
        "part",
        F.col("order.name").alias("filter_order"),
        "step",
        kept[F.col("after")].alias("kept"),
        lost("kept").alias("removed"),
        (kept[0] - kept[F.col("own")] - lost("kept")).alias("redundant"),
        (kept[SETS - 1 - F.col("own")] - kept[SETS - 1]).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.col("by_filter")[F.log2(F.col("own")).cast("int")].alias("shapley"),
    )
