"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Only toxic labels are trusted; every other text counts as unlabelled, a mixture
of toxic and clean.  A logistic model over letter groups is trained with a risk
estimate that subtracts the toxic share from the unlabelled loss and is never
allowed below zero, so that the model cannot win by memorising the few
confirmed texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.tables import COUNTER_PARTS, counter_parts, summed_counters, tidy
from keyline.llm.wordhash import chunks, mix

# Letters per group; groups may begin or end at a word's edge.
GROUP_BYTES = 5
SLOT_BITS = 20
# Unlabelled texts that one model is trained on.
TEXTS_PER_SET = 20_000

_PLAIN = np.full(256, 32, dtype=np.uint8)
_PLAIN[128:] = np.arange(128, 256)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[65:91] = _PLAIN[97:123] = np.arange(97, 123)


@dataclass(frozen=True)
class Model:
    """Weights of the letter groups that tell toxic texts apart."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << SLOT_BITS)
        table[self.slots] = self.weights
        return table


def group_slots(data: np.ndarray) -> np.ndarray:
    """Hash slot of the letter group that starts at every byte but the last few."""
    plain = _PLAIN[data].astype(np.uint64)
    size = max(0, len(plain) - GROUP_BYTES + 1)
    joined = np.zeros(size, dtype=np.uint64)
    for k in range(GROUP_BYTES):
        joined = (joined << np.uint64(8)) | plain[k : k + size]
    return (mix(joined) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slots(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The letter groups of every text, in text order with repeats."""
    for _, data, ends in chunks(texts):
        slots, begin = group_slots(data), 0
        for end in ends.tolist():
            # A text that is shorter than a group has none.
            yield slots[begin : max(begin, end - GROUP_BYTES + 1)]
            begin = end


def _distinct_slots(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The letter groups of every text, each once."""
    last = np.empty(1 << SLOT_BITS, np.int32)
    for slots in _slots(texts):
        place = np.arange(len(slots), dtype=np.int32)
        last[slots] = place
        yield slots[last[slots] == place]


def _texts_with_group(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each letter group occurs, and the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts = np.zeros(1 << SLOT_BITS, np.int64), 0
        for rows in batches:
            for slots in _distinct_slots(rows["text"].tolist()):
                total[slots] += 1
            texts += len(rows)
        if texts:
            yield from counter_parts(total, texts)

    return summed_counters(documents.select("text").mapInPandas(tidy(count), COUNTER_PARTS), 1 << SLOT_BITS)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = 2000,
    prior: float | None = None,
    steps: int = 400,
) -> Model:
    """Train on confirmed toxic texts and on all texts of ``documents``, as unlabelled ones.

    ``labels`` holds ``doc_id`` and ``toxic`` (0, 1 or null); of it, only
    confirmed toxic rows and the share of toxic rows (the class prior, unless
    given) are used.  The toxic texts are at most ``max_toxic``, in hash order
    of their ``doc_id``.  Without toxic texts every score is the prior.

    Letter groups are chosen by how often they occur in all texts.  The texts,
    reduced to the chosen groups, are dealt into random sets of bounded size;
    a model is trained on each, and their weights are averaged.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(prior, 1e-3), 0.5)
    base = Model(np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior))))
    chosen = known.where("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_toxic)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text").toPandas()["text"].tolist()
    toxic = list(_distinct_slots(texts))
    if not toxic:
        return base
    in_toxic = np.bincount(np.concatenate(toxic), minlength=1 << SLOT_BITS) / len(toxic)
    counts, n_texts = _texts_with_group(documents)
    in_all = counts / n_texts
    # Keep the groups that toxic texts have clearly more often than texts in general.
    noise = np.sqrt((in_all + 1 / n_texts) * (1 / len(toxic) + 1 / n_texts))
    slots = np.flatnonzero((in_toxic - in_all > 6 * noise) & (in_toxic > 2 * in_all))
    if not len(slots):
        return base
    column_of = np.full(1 << SLOT_BITS, -1, np.int32)
    column_of[slots] = np.arange(len(slots))
    shared = documents.sparkSession.sparkContext.broadcast((column_of, [_present(column_of, t) for t in toxic]))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [np.unique(_present(shared.value[0], t)).tobytes() for t in _slots(rows["text"].tolist())]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "columns": found})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        others = [np.frombuffer(c, np.int32) for c in rows["columns"]]
        weights, bias = _fit(shared.value[1], others, len(slots), prior, steps)
        return pd.DataFrame({"column": np.arange(-1, len(slots)), "weight": np.r_[bias, weights]})

    n_sets = -(-n_texts // TEXTS_PER_SET)
    dealt = documents.select("doc_id", "text").mapInPandas(tidy(reduce), "doc_id long, columns binary")
    sets = dealt.select(F.pmod(F.xxhash64("doc_id", "columns"), F.lit(n_sets)).alias("set"), "columns").groupBy("set")
    mean = sets.applyInPandas(fit, "column int, weight double").groupBy("column").agg(F.avg("weight").alias("weight"))
    found = mean.toPandas().sort_values("column")["weight"].to_numpy()  # one row for each chosen group
    shared.unpersist()
    return Model(slots, found[1:], float(found[0]))


def _present(column_of: np.ndarray, slots: np.ndarray) -> np.ndarray:
    columns = column_of[slots]
    return columns[columns >= 0]


def _fit(
    toxic: list[np.ndarray], others: list[np.ndarray], n_columns: int, prior: float, steps: int
) -> tuple[np.ndarray, float]:
    """Non-negative positive-unlabelled logistic regression by gradient steps: weights and bias."""
    texts, n_toxic, n_other = [*toxic, *others], len(toxic), len(others)
    is_toxic = np.arange(len(texts)) < n_toxic
    row, column = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    weights, bias = np.zeros(n_columns), float(np.log(prior / (1 - prior)))
    speed, speed_bias = np.zeros(n_columns), 0.0
    for step in range(steps):
        margin = bias + np.bincount(row, weights[column], minlength=len(texts))
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        # Losses for calling a text clean; the toxic part of the unlabelled ones is taken out again.
        as_clean = np.logaddexp(0, margin)
        negative = as_clean[~is_toxic].mean() - prior * as_clean[is_toxic].mean()
        gradient = np.where(is_toxic, -prior * p / n_toxic, p / n_other)
        if negative < 0:
            gradient = -gradient
        else:
            gradient = gradient + np.where(is_toxic, prior * (p - 1) / n_toxic, 0)
        push = np.bincount(column, gradient[row], minlength=n_columns) + 1e-4 * weights
        speed = 0.9 * speed + push
        speed_bias = 0.9 * speed_bias + gradient.sum()
        rate = 2.0 / (1 + step / 100)
        weights, bias = weights - rate * speed, bias - rate * speed_bias
    return weights, float(bias)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Toxicity of every whole text: (doc_id, score) with scores from 0 to 1.

    Null and empty texts get the model's score for a text without any signs.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = shared.value.table()
        for rows in batches:
            margins = []
            for _, data, ends in chunks(rows["text"].tolist()):
                slots = group_slots(data)
                at = np.flatnonzero(table[slots])
                owner = np.searchsorted(ends, at, "right")
                inside = at + GROUP_BYTES < ends[owner] + 1
                # A group counts once in a text, however often it occurs.
                pairs = np.unique(np.stack([owner[inside], slots[at[inside]]]), axis=1)
                margins.append(np.bincount(pairs[0], table[pairs[1]], minlength=len(ends)))
            margin = shared.value.bias + np.concatenate(margins)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": 1 / (1 + np.exp(-np.clip(margin, -30, 30)))})

    return documents.select("doc_id", "text").mapInPandas(tidy(apply), "doc_id long, score double")
