"""Temporal joins: as-of (stream-table), band (stream-stream) and lookup joins.

None of these is a plain equi-join on a possibly hot key.  A buyer with a
large share of all orders, or a garbage order id that collects payments,
would otherwise put all of its rows, or all of its pairs, in one task.  Both
temporal joins therefore add a time bucket to the equi-join key:

* ``asof_join`` scans each ``(key, time bucket)`` with a window and carries
  the last table version of earlier buckets in from a small per-key table;
* ``band_join`` copies each right row into the (at most three) buckets whose
  left rows it can match, so each pair is compared in exactly one bucket.

``lookup_join`` is the replicated-table lookup: a plain equi-join whose small
side Spark broadcasts after checking its size (static estimate or AQE's
runtime statistics), and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _time_bucket(ts: Column, width_micros: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_micros)).cast("bigint")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    right_order: Sequence[str],
    right_cols: Sequence[str],
    prefix: str = "r_",
    how: str = "inner",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Attach to each left row the right row current at its time.

    The current right row has ``right_key == left_key`` and the greatest
    ``(right_time, *right_order)`` among rows with ``right_time <=
    left_time``; a right row at the same instant counts.  Its ``right_cols``
    are added with ``prefix``; ``{prefix}matched`` tells whether one exists.
    ``how='inner'`` drops unmatched left rows (and left rows with a null
    key); ``how='left'`` keeps them with nulls.  Later right rows never
    change an earlier left row.  Keys are compared exactly.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    width = bucket_seconds * _MICROS
    lcols = left.columns
    keyed_left = left.filter(F.col(left_key).isNotNull())
    version = F.struct(
        F.col(right_time).alias("_t"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)],
        *[F.col(c).alias(f"_c_{c}") for c in right_cols],
    )
    r = right.filter(F.col(right_key).isNotNull()).select(
        F.col(right_key).alias("_k"),
        _time_bucket(F.col(right_time), width).alias("_b"),
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        version.alias("_ver"),
        F.lit(None).cast(left.select(F.struct(*lcols)).schema[0].dataType).alias("_row"),
    )
    lrows = keyed_left.select(
        F.col(left_key).alias("_k"),
        _time_bucket(F.col(left_time), width).alias("_b"),
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(r.schema["_ver"].dataType).alias("_ver"),
        F.struct(*lcols).alias("_row"),
    )
    # Last version inside each (key, bucket), then carried across buckets.
    last_in_bucket = r.groupBy("_k", "_b").agg(F.max_by("_ver", "_ver").alias("_ver"))
    left_buckets = lrows.select("_k", "_b").distinct().withColumn("_ver", F.lit(None).cast(r.schema["_ver"].dataType))
    w_carry = Window.partitionBy("_k").orderBy("_b", F.col("_ver").isNull().desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        last_in_bucket.withColumn("_is_left", F.lit(False))
        .unionByName(left_buckets.withColumn("_is_left", F.lit(True)))
        .withColumn("_carry", F.last("_ver", ignorenulls=True).over(w_carry))
        .filter("_is_left")
        .select("_k", "_b", "_carry")
    )
    # Versions inside the bucket, in (time, table-first, order) sequence.
    w_in = Window.partitionBy("_k", "_b").orderBy("_t", "_side", "_ver").rowsBetween(Window.unboundedPreceding, 0)
    scanned = (
        r.unionByName(lrows)
        .withColumn("_cur", F.last("_ver", ignorenulls=True).over(w_in))
        .filter(F.col("_side") == 1)
        .join(carry, ["_k", "_b"])
        .withColumn("_match", F.coalesce("_cur", "_carry"))
    )
    out = scanned.select(
        *[F.col("_row").getField(c).alias(c) for c in lcols],
        F.col("_match").isNotNull().alias(f"{prefix}matched"),
        *[F.col("_match").getField(f"_c_{c}").alias(f"{prefix}{c}") for c in right_cols],
    )
    if how == "inner":
        return out.filter(F.col(f"{prefix}matched"))
    unkeyed = left.filter(F.col(left_key).isNull()).select(
        *lcols,
        F.lit(False).alias(f"{prefix}matched"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(f"{prefix}{c}") for c in right_cols],
    )
    return out.unionByName(unkeyed)


def band_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    before_seconds: float,
    after_seconds: float,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal keys whose times lie within a band.

    A pair matches when ``left_key == right_key`` (exactly, nulls never
    match) and ``left_time - before <= right_time <= left_time + after``,
    both ends included.  ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.  Column names of the two sides must not clash, except
    that the helper columns ``_jk`` and ``_jb`` are reserved.
    """
    before = int(round(before_seconds * _MICROS))
    after = int(round(after_seconds * _MICROS))
    width = max(before + after, 1)
    lb = left.withColumn("_jk", F.col(left_key)).withColumn("_jb", _time_bucket(F.col(left_time), width))
    rmic = F.unix_micros(F.col(right_time))
    # A left row at t matches right rows in [t - before, t + after], so a right
    # row at r can only meet left rows in [r - after, r + before].
    lo = F.floor((rmic - F.lit(after)) / F.lit(width)).cast("bigint")
    hi = F.floor((rmic + F.lit(before)) / F.lit(width)).cast("bigint")
    rb = right.filter(F.col(right_key).isNotNull()).withColumn("_jk", F.col(right_key)).withColumn(
        "_jb", F.explode(F.sequence(lo, hi))
    )
    lmic = F.unix_micros(lb[left_time])
    cond = (
        (lb["_jk"] == rb["_jk"])
        & (lb["_jb"] == rb["_jb"])
        & (F.unix_micros(rb[right_time]) >= lmic - F.lit(before))
        & (F.unix_micros(rb[right_time]) <= lmic + F.lit(after))
    )
    joined = lb.join(rb, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_jk", "_jb")
    return joined.drop(lb["_jk"]).drop(lb["_jb"]).drop(rb["_jk"]).drop(rb["_jb"])


def lookup_join(stream: DataFrame, table: DataFrame, stream_key: Column, table_key: str, how: str = "inner") -> DataFrame:
    """Look up each stream row in a replicated table by a key derived from the row.

    The table side is a compacted changelog (one row per key).  Spark
    broadcasts it when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks with runtime
    sizes) and falls back to a shuffled join when it is larger.
    """
    return stream.join(table, stream_key == table[table_key], how)
