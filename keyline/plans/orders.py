"""The orders domain: product counts, profile and discount enrichment, payments.

Orders arrive keyed by user.  Each order is enriched with the buyer's profile
current at the order's time (an as-of join with the profile changelog), then
with the profile's discount (a lookup in the replicated discount table), and
finally matched with payments of its order id within five minutes either
side (a band join).  Orders paid with status exactly ``PAID`` are the paid
orders, written to an output topic keyed by order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.text import first_letter
from keyline.functions.time import utc_day
from keyline.operators.joins import asof_join, band_join, lookup_join
from keyline.operators.scans import DEFAULT_WIDTH, running_max_before, running_sum
from keyline.operators.selection import kth_smallest
from keyline.operators.tables import last_per_key, latest_table, merge_updates
from keyline.session import work_path
from keyline.sinks import write_keyed_table, write_topic
from keyline.sources.tables import read_table

PAID = "PAID"
EXPENSIVE = 1000.0
PAYMENT_BAND_SECONDS = 300
TUMBLING_WINDOW = "10 seconds"


# Operators over DataFrames ---------------------------------------------------


def product_counts(orders: DataFrame) -> DataFrame:
    """Products bought per record key, every list element counting; null keys skipped."""
    return (
        orders.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.sum(F.size("products")).cast("bigint").alias("product_count"))
        .filter(F.col("product_count") > 0)
    )


def product_counts_by_letter(orders: DataFrame) -> DataFrame:
    """Products bought per lower-cased first character of the record key."""
    return (
        orders.filter(F.col("key").isNotNull())
        .groupBy(first_letter(F.col("key")).alias("letter"))
        .agg(F.sum(F.size("products")).cast("bigint").alias("product_count"))
        .filter(F.col("product_count") > 0)
    )


def windowed_product_counts(orders: DataFrame, duration: str = TUMBLING_WINDOW) -> DataFrame:
    """Products per record key in epoch-aligned tumbling windows of order time."""
    return (
        orders.filter(F.col("key").isNotNull())
        .groupBy("key", F.window("ts", duration).alias("w"))
        .agg(F.sum(F.size("products")).cast("bigint").alias("product_count"))
        .filter(F.col("product_count") > 0)
        .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "product_count")
    )


def stream_time(df: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``stream_time``: the greatest ``ts`` among rows of lower offset (null for the first)."""
    return running_max_before(df, [], ["offset"], "ts", "stream_time", width)


def grace_filtered_window_counts(
    orders: DataFrame, grace_seconds: int = 86_390, duration_seconds: int = 10, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Tumbling-window product counts that drop records arriving after their window's grace.

    A record's stream time is the greatest ``ts`` of all records of lower
    offset; the record is dropped when its window end plus the grace period
    is at or before that stream time.
    """
    timed = stream_time(orders.select("offset", "ts", "key", "products"), width)
    window_end_micros = (
        (F.floor(F.unix_micros("ts") / F.lit(duration_seconds * 1_000_000)) + 1) * F.lit(duration_seconds * 1_000_000)
    )
    on_time = F.col("stream_time").isNull() | (
        window_end_micros + F.lit(grace_seconds * 1_000_000) > F.unix_micros("stream_time")
    )
    return windowed_product_counts(timed.filter(on_time), f"{duration_seconds} seconds")


def product_count_changes(orders: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The running product count of a record key after each purchased product."""
    bought = orders.filter(F.col("key").isNotNull()).select(
        "offset", "key", F.posexplode("products").alias("position", "product")
    )
    return running_sum(bought.withColumn("_one", F.lit(1)), ["key"], ["offset", "position"], "_one", "count", width).select(
        "offset", F.col("position").cast("int").alias("position"), "key", "product", "count"
    )


def distinct_buyers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per product.

    The sketch skips empty strings, so user ids get a prefix.
    Uses the DataSketches HLL sketch: small groups are kept as an exact list
    of hash coupons, large ones as a 2^lg_config_k register sketch (about
    0.8 % standard error at 14).  Sketches merge partially before the
    shuffle, so a product bought by everyone costs no more than any other.
    """
    return (
        orders.select("user_id", F.explode("products").alias("product"))
        .groupBy("product")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "user_id"), lg_config_k)).cast("double").alias("buyers"))
    )


def bought_together(orders: DataFrame, top: int = 10) -> DataFrame:
    """Per product, the ``top`` others most often bought in the same order.

    An order is a distinct ``order_id`` with the products of all its rows;
    null products are ignored.  Each pair is counted once, in one direction,
    and turned around after the count.  Ties go to the smaller product.
    """
    basket = orders.select("order_id", F.explode("products").alias("product")).filter("product is not null").distinct()
    other = basket.select("order_id", F.col("product").alias("other_product"))
    pairs = (
        basket.join(other, "order_id")
        .filter(F.col("product") < F.col("other_product"))
        .groupBy("product", "other_product")
        .agg(F.count("*").alias("order_count"))
    )
    # One pass over the counts gives both directions of each pair.
    both = F.array(
        F.struct("product", "other_product"), F.struct(F.col("other_product").alias("product"), F.col("product").alias("other_product"))
    )
    ranked = Window.partitionBy("product").orderBy(F.desc("order_count"), "other_product")
    return (
        pairs.select(F.explode(both).alias("pair"), "order_count")
        .select("pair.*", "order_count")
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= top)
        .select("product", "rank", "other_product", "order_count")
    )


def profile_table(profiles: DataFrame) -> DataFrame:
    """Latest profile of every user; deleted users left out."""
    return latest_table(profiles, "key", "profile").select("key", "profile", "offset", "ts")


def discount_lookup(discounts: DataFrame) -> DataFrame:
    """Current multiplier of every profile; tombstoned profiles left out."""
    return latest_table(discounts, "key", "profile").select("key", "profile", "factor", "offset")


def attach_profile(orders: DataFrame, profiles: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the buyer's profile current at the order's time (as-of join on the record key).

    Adds ``p_matched``, ``p_profile`` (null for a tombstone) and
    ``p_offset``.  ``how='inner'`` keeps only orders with a live profile.
    """
    joined = asof_join(
        orders, profiles, "key", "key", "ts", "ts", ["offset"], ["profile", "offset"], prefix="p_", how="left" if how == "left" else "inner"
    )
    if how == "inner":
        return joined.filter(F.col("p_profile").isNotNull())
    return joined


def apply_discount(orders_with_profile: DataFrame, discounts: DataFrame, how: str = "inner") -> DataFrame:
    """Multiply each order's amount by its profile's current factor (lookup join)."""
    table = discount_lookup(discounts).select(F.col("key").alias("d_key"), F.col("factor"))
    joined = lookup_join(orders_with_profile, table, F.col("p_profile"), "d_key", how).drop("d_key")
    return joined.withColumn("amount", F.col("amount") * F.col("factor"))


def paid_payments_of(payments: DataFrame) -> DataFrame:
    """Payments whose status is exactly ``PAID``."""
    return payments.filter(F.col("status") == PAID)


def match_payments(orders: DataFrame, payments: DataFrame, how: str = "inner") -> DataFrame:
    """Band join of orders (``order_id``, ``ts``) with payments (record ``key``, ``ts``).

    A pair matches when the payment key equals the order id and the payment
    time is within five minutes of the order time, ends included.  Payment
    columns come back as ``pay_offset``, ``pay_ts``, ``pay_key``,
    ``pay_status``.
    """
    pays = payments.select(
        F.col("offset").alias("pay_offset"),
        F.col("ts").alias("pay_ts"),
        F.col("key").alias("pay_key"),
        F.col("status").alias("pay_status"),
    )
    return band_join(orders, pays, "order_id", "pay_key", "ts", "pay_ts", PAYMENT_BAND_SECONDS, PAYMENT_BAND_SECONDS, how)


def enriched_orders(orders: DataFrame, profiles: DataFrame, discounts: DataFrame) -> DataFrame:
    """Orders with profile and discount applied, as the paid-orders job sees them."""
    return apply_discount(attach_profile(orders, profiles), discounts)


def paid_order_rows(orders: DataFrame, profiles: DataFrame, discounts: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per (discounted order, PAID payment within five minutes)."""
    matched = match_payments(enriched_orders(orders, profiles, discounts), paid_payments_of(payments))
    return matched.select(
        "order_id",
        "user_id",
        "products",
        "amount",
        F.col("p_profile").alias("profile"),
        F.col("offset").alias("order_offset"),
        F.col("pay_offset").alias("payment_offset"),
        F.greatest("ts", "pay_ts").alias("ts"),
    )


def encode_order_records(paid: DataFrame) -> DataFrame:
    """Paid orders as wire records: UTF-8 order id key and compact JSON order value."""
    value = F.to_json(
        F.struct(
            F.col("order_id").alias("orderId"),
            F.col("user_id").alias("user"),
            F.col("products").alias("products"),
            F.col("amount").alias("amount"),
        )
    )
    return paid.select(
        "order_offset", "payment_offset", F.encode("order_id", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value")
    )


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "user_orders"),
        read_table(spark, data_dir, "profile_changes"),
        read_table(spark, data_dir, "discount_rates"),
        read_table(spark, data_dir, "payments"),
    )


# Jobs over the stored topic tables ------------------------------------------


def products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought per record key."""
    return product_counts(read_table(spark, data_dir, "user_orders"))


def products_by_first_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought per lower-cased first letter of the record key."""
    return product_counts_by_letter(read_table(spark, data_dir, "user_orders"))


def products_per_user_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per record key in ten-second tumbling windows, nothing dropped."""
    return windowed_product_counts(read_table(spark, data_dir, "user_orders"))


def expensive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose amount before any discount is at least 1000."""
    return read_table(spark, data_dir, "user_orders").filter(F.col("amount") >= EXPENSIVE)


def order_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order projected to its product list, keeping the record key."""
    return read_table(spark, data_dir, "user_orders").select("offset", "key", "products")


def purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchased product, keeping the record key."""
    orders = read_table(spark, data_dir, "user_orders")
    return orders.select("offset", F.posexplode("products").alias("position", "product"), "key").select(
        "offset", F.col("position").cast("int").alias("position"), "key", "product"
    )


def paid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose status is exactly PAID."""
    return paid_payments_of(read_table(spark, data_dir, "payments")).select("offset", "ts", "key", "order_id")


def orders_by_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders re-keyed from user to order id."""
    orders = read_table(spark, data_dir, "user_orders")
    return orders.select("offset", F.col("order_id").alias("key"), "ts", "user_id", "products", "amount")


def product_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of the per-user product count table."""
    return product_count_changes(read_table(spark, data_dir, "user_orders"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct buyers of every product."""
    return distinct_buyers(read_table(spark, data_dir, "user_orders"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often bought with each product."""
    return bought_together(read_table(spark, data_dir, "user_orders"))


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile changelog read as a table."""
    return profile_table(read_table(spark, data_dir, "profile_changes"))


def discount_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discount changelog read as a lookup table."""
    return discount_lookup(read_table(spark, data_dir, "discount_rates"))


def compact_changelog(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compact the profile changelog to its last record per key, tombstones kept, and write it."""
    compacted = last_per_key(read_table(spark, data_dir, "profile_changes")).select("offset", "ts", "key", "profile")
    path = output_dir or work_path(spark, "compacted_profiles")
    write_keyed_table(compacted, path, ["key"])
    return spark.read.parquet(path)


def merge_profile_updates(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the second half of the profile changelog into a table built from the first half.

    The table is written, the batch merged into it in place (the merged
    result is checkpointed before the overwrite, so the write never reads
    the files it replaces), and the batch applied a second time, which must
    leave the table unchanged.
    """
    changes = read_table(spark, data_dir, "profile_changes")
    n = changes.count()
    cut = kth_smallest(changes, "offset", n // 2) if n else 0
    path = table_dir or work_path(spark, "profile_table")
    write_keyed_table(profile_table(changes.filter(F.col("offset") < cut)), path, ["key"])
    batch = changes.filter(F.col("offset") >= cut)
    for _ in range(2):
        current = spark.read.parquet(path)
        merged = merge_updates(current, batch, "key", "profile").select("key", "profile", "offset", "ts").checkpoint()
        write_keyed_table(merged, path, ["key"])
    return spark.read.parquet(path)


def orders_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the buyer's profile current at the order's time."""
    orders, profiles, _, _ = _inputs(spark, data_dir)
    return attach_profile(orders, profiles).select(
        F.col("offset").alias("order_offset"), "order_id", "key", F.col("p_profile").alias("profile"), F.col("p_offset").alias("profile_offset")
    )


def discounted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their profile's discount applied."""
    orders, profiles, discounts, _ = _inputs(spark, data_dir)
    return enriched_orders(orders, profiles, discounts).select(
        F.col("offset").alias("order_offset"), "order_id", "user_id", "products", F.col("p_profile").alias("profile"), "factor", "amount"
    )


def order_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders matched to payments of their order id within five minutes, any status."""
    orders, _, _, payments = _inputs(spark, data_dir)
    return match_payments(orders, payments).select(
        F.col("offset").alias("order_offset"),
        F.col("pay_offset").alias("payment_offset"),
        "order_id",
        F.col("pay_status").alias("status"),
        F.col("ts").alias("order_ts"),
        F.col("pay_ts").alias("payment_ts"),
        F.greatest("ts", "pay_ts").alias("ts"),
    )


def paid_orders(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The paid-orders job: enrich, discount, match PAID payments; written keyed by order id."""
    paid = paid_order_rows(*_inputs(spark, data_dir))
    path = output_dir or work_path(spark, "paid_orders")
    write_keyed_table(paid, path, ["order_id"], unique=False)
    return spark.read.parquet(path)


def discount_cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """What paid orders were worth before and after their discount, per UTC day and profile.

    An order id counts once: the paid row of the lowest order and payment offsets.
    """
    inputs = _inputs(spark, data_dir)
    once = (
        paid_order_rows(*inputs)
        .groupBy("order_id")
        .agg(F.min(F.struct("order_offset", "payment_offset", "profile", "amount")).alias("paid"))
        .select("paid.*")
    )
    sent = inputs[0].select(
        F.col("offset").alias("order_offset"), utc_day("ts").alias("day"), F.col("amount").alias("gross")
    )
    return once.join(sent, "order_offset").groupBy("day", "profile").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("gross").alias("gross_amount"), F.sum("amount").alias("net_amount")
    )


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted orders with no PAID payment within five minutes."""
    orders, profiles, discounts, payments = _inputs(spark, data_dir)
    unpaid = match_payments(enriched_orders(orders, profiles, discounts), paid_payments_of(payments), "left_anti")
    return unpaid.select(F.col("offset").alias("order_offset"), "order_id", "user_id", "amount")


def double_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records the paid-orders job emits more than once."""
    paid = paid_order_rows(*_inputs(spark, data_dir))
    return (
        paid.groupBy("order_offset", "order_id")
        .agg(F.count(F.lit(1)).alias("paid_count"))
        .filter(F.col("paid_count") >= 2)
    )


def order_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order record, where the paid-orders job kept or dropped it."""
    orders, profiles, discounts, payments = _inputs(spark, data_dir)
    with_profile = attach_profile(orders, profiles, how="left")
    table = discount_lookup(discounts).select(F.col("key").alias("d_key"), "factor")
    with_discount = lookup_join(with_profile, table, F.col("p_profile"), "d_key", "left")
    pays = match_payments(with_discount.filter(F.col("factor").isNotNull()), paid_payments_of(payments))
    counts = pays.groupBy(F.col("offset").alias("_o")).agg(F.count(F.lit(1)).alias("_paid"))
    judged = with_discount.join(counts, with_discount["offset"] == counts["_o"], "left")
    outcome = (
        F.when(F.col("key").isNull(), F.lit("no_key"))
        .when(F.col("p_profile").isNull(), F.lit("no_profile"))
        .when(F.col("factor").isNull(), F.lit("no_discount"))
        .when(F.col("_paid").isNull(), F.lit("unpaid"))
        .otherwise(F.lit("paid"))
    )
    return judged.select(
        F.col("offset").alias("order_offset"), "order_id", outcome.alias("outcome"), F.coalesce("_paid", F.lit(0)).cast("bigint").alias("paid_count")
    )


def publish_paid_orders(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the paid orders to their output topic as wire records keyed by order id."""
    records = encode_order_records(paid_order_rows(*_inputs(spark, data_dir)))
    path = output_dir or work_path(spark, "paid_orders_topic")
    write_topic(records, path)
    return spark.read.parquet(path)


def late_arrivals(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Records whose event time lags their stream's progress by more than an hour."""
    out = None
    for name in ("feed_messages", "user_orders", "payments"):
        timed = stream_time(read_table(spark, data_dir, name).select("offset", "ts"))
        lag = (F.unix_micros("stream_time") - F.unix_micros("ts")) / F.lit(1_000_000.0)
        late = timed.filter(F.unix_micros("ts") < F.unix_micros("stream_time") - F.lit(lateness_seconds * 1_000_000)).select(
            F.lit(name).alias("source"), "offset", "ts", "stream_time", lag.alias("lag_seconds")
        )
        out = late if out is None else out.unionByName(late)
    return out


def windowed_counts_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second window counts that drop records arriving after the window's grace period."""
    return grace_filtered_window_counts(read_table(spark, data_dir, "user_orders"))
