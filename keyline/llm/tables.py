"""Small helpers shared by the jobs: stored intermediate tables, sorted groups, components."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.session import work_path


# Counters of one task in slices, with the number of rows that it has counted.
COUNTER_PARTS = "part int, counts binary, n_rows long"
_SLICE = 1 << 14
# Partial counters added up by one task.
_COUNTERS_PER_TASK = 256
# Texts that a task hands to Python at a time; a batch is held several times over, in Python and beside the heap.
BATCH_ROWS = 1_000


def use_small_batches(spark: SparkSession) -> None:
    """Bound the memory of tasks that read whole texts in Python, for all later jobs of this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def tidy(work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``work`` for ``mapInPandas``, giving memory back to the system when a task ends.

    Python workers live on between tasks, and each would keep what its largest
    batch has taken, beside those of the stages that follow.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return run


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared working folder and read it back.

    Later steps then start from files that outlive any executor, and repeated
    use does not compute the rows again.
    """
    spark: SparkSession = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def split_by(df: DataFrame, key: str, ids: DataFrame, bits: int = 1 << 22) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be in ``ids`` (one column of integers), and rows where it cannot be.

    The first part holds every row that is in ``ids`` and few others.  A bitmap
    of fixed size, at most ``bits`` / 64 short rows, is broadcast, so the large
    side is not shuffled.
    """
    slot = F.pmod(F.xxhash64(ids.columns[0]), F.lit(bits))
    words = ids.select(slot.alias("slot")).groupBy((F.col("slot") / 64).cast("long").alias("word"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bitmap"))
    # The rows travel in one column, so that no name of theirs clashes with the names used here.
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    marked = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), slot.alias("slot"), (slot / 64).cast("long").alias("word"))
    marked = marked.join(F.broadcast(words), "word", "left")
    hit = F.expr("coalesce(getbit(bitmap, cast(slot % 64 as int)), 0) = 1")
    return marked.where(hit).select("row.*"), marked.where(~hit).select("row.*")


def likely_in(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``ids``, and no other."""
    return split_by(df, key, ids)[0]


def without(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Drop the rows whose ``key`` is in ``ids``; only rows that may be are shuffled."""
    ids = stored(ids.distinct(), "dropped")
    maybe, clean = split_by(df, key, ids)
    return clean.unionByName(maybe.join(ids.toDF(key), key, "left_anti"))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut the batches of a partition sorted by ``keys`` so that no group is split."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(last[::-1].argmin() if not last.all() else len(batch))
        if rest and (cut or not (rest[-1][keys].iloc[-1] == batch[keys].iloc[0]).all()):
            yield pd.concat([*rest, batch.iloc[:cut]], ignore_index=True)
            rest = []
        elif cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        rest.append(batch.iloc[cut:])
    if rest:
        yield pd.concat(rest, ignore_index=True)


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: (node, component).

    ``edges`` holds two columns of integers, in either direction and with
    repeats.  Every node hangs itself and its larger neighbours on its smallest
    neighbour, in turns, until only stars are left; the number of turns grows
    with the logarithm of the longest path.  A node of very many edges is never
    gathered: its minimum is aggregated before the shuffle.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    pairs, seen = stored(pairs, "edges"), None
    while True:
        # Large star: larger neighbours move to the smallest neighbour.
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: smaller neighbours and the node itself do the same.
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(
            moved.unionByName(low.withColumnRenamed("m", "v")).where("u != v").distinct(), "edges"
        )
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def counter_parts(counts: np.ndarray, n_rows: int) -> Iterator[pd.DataFrame]:
    """Counters in the form that ``summed_counters`` adds up."""
    parts = counts.reshape(-1, _SLICE)
    yield pd.DataFrame({"part": range(len(parts)), "counts": [p.tobytes() for p in parts], "n_rows": n_rows})


def summed_counters(parts: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """The sum of every task's counters, and of their rows; ``size`` numbers reach the driver."""

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(_SLICE, dtype=np.int64)
        for counts in group["counts"]:
            total += np.frombuffer(counts, dtype=np.int64)
        return pd.DataFrame({"part": group["part"].iloc[:1], "counts": [total.tobytes()], "n_rows": [group["n_rows"].sum()]})

    turns = parts.withColumn("turn", F.floor(F.spark_partition_id() / _COUNTERS_PER_TASK)).groupBy("part", "turn")
    sums = turns.applyInPandas(add, COUNTER_PARTS).groupBy("part").applyInPandas(add, COUNTER_PARTS)
    total, n_rows = np.zeros(size, dtype=np.int64), 0
    for part, counts, n_rows in sums.collect():
        total[part * _SLICE : (part + 1) * _SLICE] = np.frombuffer(counts, dtype=np.int64)
    return total, n_rows
