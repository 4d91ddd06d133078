"""Skew-safe ordered scans: running totals, running maxima, previous/next rows.

A running aggregate "per key in arrival order" is the heart of a changelog:
the count of a word after each occurrence, the follower count after each
follow, the stream time before each record.  The textbook plan, a window
``partitionBy(key).orderBy(offset)``, sends every row of a key to one task.
When one key carries a large share of all rows (a hot word, a celebrity
followee, a global scan with no key at all), that task is the whole job.

These scans split the order column into fixed-width buckets instead:

1. aggregate each ``(key, bucket)`` with a partial (map-side) aggregate;
2. combine the bucket aggregates of a key in bucket order, a window over at
   most ``max(order) / width`` rows per key;
3. scan inside each ``(key, bucket)`` with a window and add the carry.

No task ever holds more than one bucket of one key, the carry table is
small, and the join of step 3 shares its partitioning with the window.
``width`` bounds the rows per task; choose it from the data's density.

Keys must be non-null; callers filter or coalesce null keys first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 20

_B = "_scan_bucket"


def _bucket(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def _keyed(keys: Sequence[str], *extra: str):
    cols = [*keys, *extra]
    return Window.partitionBy(*cols) if cols else Window.partitionBy(F.lit(0))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    out: str,
    width: int = DEFAULT_WIDTH,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same keys up to this one.

    Rows are ordered by ``order`` (unique within the keys, first column
    numeric and used for bucketing).  ``inclusive=False`` excludes the row
    itself.  The result is 0 when nothing precedes.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("_scan_v", value_col.cast("bigint")).withColumn(_B, _bucket(order[0], width))
    totals = d.groupBy(*keys, _B).agg(F.sum("_scan_v").alias("_scan_t"))
    w_buckets = Window.partitionBy(*keys).orderBy(_B) if keys else Window.orderBy(_B)
    carry = totals.withColumn(
        "_scan_c",
        F.coalesce(F.sum("_scan_t").over(w_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_scan_t")
    w_in = _keyed(keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return (
        d.join(carry, [*keys, _B])
        .withColumn(out, (F.col("_scan_c") + F.coalesce(F.sum("_scan_v").over(w_in), F.lit(0))).cast("bigint"))
        .drop("_scan_v", "_scan_c", _B)
    )


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same keys strictly before this one.

    Null when no row precedes.  Used for stream time (greatest event time
    seen so far) and for sequence audits.
    """
    d = df.withColumn(_B, _bucket(order[0], width))
    maxima = d.groupBy(*keys, _B).agg(F.max(value).alias("_scan_m"))
    w_buckets = Window.partitionBy(*keys).orderBy(_B) if keys else Window.orderBy(_B)
    carry = maxima.withColumn(
        "_scan_c", F.max("_scan_m").over(w_buckets.rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_scan_m")
    w_in = _keyed(keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        d.join(carry, [*keys, _B])
        .withColumn(out, F.greatest(F.col("_scan_c"), F.max(value).over(w_in)))
        .drop("_scan_c", _B)
    )


def neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    out: str,
    direction: str = "previous",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the previous (or next) row of the same keys.

    Null for the first (or last) row of a key.  Rows are ordered by
    ``order``; its first column is numeric and used for bucketing.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    d = df.withColumn(_B, _bucket(order[0], width)).withColumn(
        "_scan_row", F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in cols])
    )
    pick = F.max_by if direction == "previous" else F.min_by
    ends = d.groupBy(*keys, _B).agg(pick("_scan_row", F.struct(*order)).alias("_scan_end"))
    w_buckets = Window.partitionBy(*keys).orderBy(_B) if keys else Window.orderBy(_B)
    shift = F.lag if direction == "previous" else F.lead
    carry = ends.withColumn("_scan_c", shift("_scan_end", 1).over(w_buckets)).drop("_scan_end")
    w_in = _keyed(keys, _B).orderBy(*order)
    inner = shift("_scan_row", 1).over(w_in)
    chosen = F.coalesce(inner, F.col("_scan_c"))
    return (
        d.join(carry, [*keys, _B])
        .withColumn(
            out,
            F.when(chosen.isNotNull(), F.struct(*[chosen.getField(f"_v_{c}").alias(c) for c in cols])),
        )
        .drop("_scan_row", "_scan_c", _B)
    )
