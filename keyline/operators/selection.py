"""Exact order statistics of integer columns without a sort.

The range of values is cut into equal buckets, the rows of each bucket are
counted, and the bucket that holds the wanted position is cut again, until it
is one value wide.  Only the counts of one round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024


def kth_smallest(df: DataFrame, col: str, k: int) -> int:
    """The value at 0-based position ``k`` of the non-null integers in ``col``, in ascending order."""
    values = df.select(F.col(col).cast("long").alias("v")).where("v is not null")
    found = values.agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("n")).first()
    if not 0 <= k < found["n"]:
        raise ValueError(f"position {k} is outside the column's {found['n']} values")
    low, high = found["low"], found["high"]
    while low < high:
        width = -(-(high - low + 1) // BUCKETS)
        bucket = F.expr(f"(v - {low}L) div {width}L")
        counts = values.where(F.col("v").between(low, high)).groupBy(bucket.alias("b")).count().orderBy("b").collect()
        for b, n in counts:
            if k < n:
                low, high = low + b * width, min(high, low + (b + 1) * width - 1)
                break
            k -= n
    return low
