"""Streaming order jobs: product counts, payment matching, windowed counts.

* Product counts per user use the built-in stateful aggregation in update
  mode, kept as a changelog folder (see ``keyline.streaming.sinks``).
* Payment matching is Spark's stream-stream interval join: both sides carry
  a watermark of ``grace`` behind their event time, the join keeps each row
  in state until no row within the band can still arrive, then evicts it,
  and the append-mode file sink writes each match exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.operators.scans import running_max_before
from keyline.plans.orders import windowed_product_counts
from keyline.streaming.sinks import changelog_writer, latest_rows, read_batches, start, write_batch
from keyline.streaming.state import BatchState

# Default grace of a ten-minute join window: one day minus the window.
JOIN_GRACE = "1430 minutes"

COUNT_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("product_count", T.LongType())])


def running_product_counts(orders: DataFrame) -> DataFrame:
    """Streaming aggregate: products bought per record key (null keys skipped)."""
    return (
        orders.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.sum(F.size("products")).cast("bigint").alias("product_count"))
    )


def start_product_counts(orders: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None):
    """Maintain per-user product counts, appending each batch's changed counts."""
    return start(
        running_product_counts(orders), "products_per_user", checkpoint, changelog_writer(output_path), "update", trigger
    )


def read_product_count_table(spark: SparkSession, output_path: str) -> DataFrame:
    """Current product count per key; keys with no product are absent."""
    return latest_rows(read_batches(spark, output_path, COUNT_SCHEMA), ["key"]).filter(F.col("product_count") > 0)


def payment_matches(orders: DataFrame, payments: DataFrame, grace: str = JOIN_GRACE, band_minutes: int = 5) -> DataFrame:
    """Stream-stream join of orders and payments of the same order id within the band."""
    o = orders.select(
        F.col("offset").alias("order_offset"), F.col("order_id"), F.col("ts").alias("order_ts")
    ).withWatermark("order_ts", grace)
    p = payments.filter(F.col("key").isNotNull()).select(
        F.col("offset").alias("payment_offset"), F.col("key").alias("pay_key"), "status", F.col("ts").alias("payment_ts")
    ).withWatermark("payment_ts", grace)
    band = F.expr(f"INTERVAL {band_minutes} MINUTES")
    cond = (
        (F.col("pay_key") == F.col("order_id"))
        & (F.col("payment_ts") >= F.col("order_ts") - band)
        & (F.col("payment_ts") <= F.col("order_ts") + band)
    )
    return o.join(p, cond, "inner").select(
        "order_offset",
        "payment_offset",
        "order_id",
        "status",
        "order_ts",
        "payment_ts",
        F.greatest("order_ts", "payment_ts").alias("ts"),
    )


def start_payment_matches(
    orders: DataFrame, payments: DataFrame, output_path: str, checkpoint: str, grace: str = JOIN_GRACE, trigger: dict | None = None
):
    """Match the order and payment streams continuously into an append-only folder."""
    return start(payment_matches(orders, payments, grace), "order_payment_matches", checkpoint, trigger=trigger, sink_path=output_path)


def read_payment_matches(spark: SparkSession, output_path: str) -> DataFrame:
    """Matches written so far (the file sink's log lists only committed files)."""
    return spark.read.parquet(output_path)


# Windowed counts with a grace period ----------------------------------------

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("product_count", T.LongType()),
    ]
)
HOUR = 3_600_000_000


def windowed_counts_batch(
    batch: DataFrame, batch_id: int, state: str, output: str, grace_seconds: int = 86_390, duration_seconds: int = 10
) -> None:
    """Count this micro-batch's on-time products into their windows and upsert the changed windows.

    A record's stream time is the greatest event time of every earlier
    record: the clock left by earlier batches, then the running maximum
    inside this batch in offset order.  A record whose window ended more
    than the grace period before its stream time is dropped.  The state holds
    the counts that each batch added, by hours; a batch reads the hours that it
    adds to, and hours past their grace leave the state.
    """
    left = BatchState(batch.sparkSession, state, batch_id)
    before, grace = left.values.get("clock"), F.lit(grace_seconds * 1_000_000)
    timed = running_max_before(batch.select("offset", "ts", "key", "products"), [], ["offset"], "ts", "_in_batch")
    stream_time = F.greatest(F.lit(before).cast("bigint"), F.unix_micros("_in_batch"))
    duration = F.lit(duration_seconds * 1_000_000)
    window_end = (F.floor(F.unix_micros("ts") / duration) + 1) * duration
    on_time = stream_time.isNull() | (window_end + grace > stream_time)
    hour = F.floor(F.unix_micros("window_start") / F.lit(HOUR))
    hours = left.add("windows", windowed_product_counts(timed.filter(on_time), f"{duration_seconds} seconds"), hour)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key", "window_start", "window_end").agg(F.sum("product_count").alias("product_count"))

    changed = left.read("windows", WINDOW_SCHEMA, added=True).select("key", "window_start")
    rows = left.read("windows", WINDOW_SCHEMA, hours).join(changed, ["key", "window_start"], "left_semi")
    write_batch(summed(rows).select(*WINDOW_SCHEMA.fieldNames()), output, batch_id)

    newest = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
    clock = max((t for t in (before, newest) if t is not None), default=None)
    if clock is not None:
        left.values["clock"] = clock
        # The last window of an hour may end after it.
        slack = (grace_seconds + duration_seconds) * 1_000_000
        left.drop("windows", [h for h in left.parts("windows") if (h + 1) * HOUR + slack <= clock])
        is_open = F.unix_micros("window_end") + grace > clock
        left.merge("windows", WINDOW_SCHEMA, hour, lambda rows: summed(rows.filter(is_open)))
    left.commit()


def start_windowed_counts(orders: DataFrame, output: str, state: str, checkpoint: str, trigger: dict | None = None):
    """Count products per user in ten-second windows, dropping records past the grace period."""
    return start(orders, "windowed_counts", checkpoint, lambda b, i: windowed_counts_batch(b, i, state, output), trigger=trigger)


def read_window_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(read_batches(spark, output, WINDOW_SCHEMA), ["key", "window_start"])
