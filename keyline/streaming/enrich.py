"""Streaming order enrichment: as-of profile join, discount lookup, paid orders.

Spark has no streaming as-of join, so the order, profile and payment streams
are unioned into one tagged stream and processed per micro-batch with the
batch operators:

* an order waits until the profile stream's watermark (its greatest event
  time minus ``lateness``) has passed its time slot, so that no on-time profile
  change can still land before it; then it is joined as of its time;
* profile versions lie in groups of users, and expire: of those that no
  on-time order can be older than, only each user's newest is kept;
* discounts are a replicated table: the job reads the topic to its end before
  it handles the first order, and takes in later updates as they come;
* PAID payments and enriched orders lie in hours of event time.  A batch reads
  the hours next to its own rows, and drops an hour once the other side's
  watermark (greatest event time minus ``grace``) rules out any further match.

``flush_*`` releases the orders still waiting when a finite run ends.  The state
is kept as ``keyline.streaming.state`` describes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.operators.tables import last_per_key
from keyline.plans.orders import PAID, apply_discount, attach_profile, match_payments
from keyline.session import work_path
from keyline.sources.tables import DISCOUNT_RATES, PAYMENTS, PROFILE_CHANGES, USER_ORDERS
from keyline.streaming.sinks import read_batches, start, write_batch
from keyline.streaming.state import BatchState

PROFILE_LATENESS = timedelta(seconds=3600)
JOIN_GRACE = timedelta(minutes=1430)
BAND = timedelta(minutes=5)

SLOT = timedelta(minutes=5)
HOUR = timedelta(hours=1)
USER_PARTS = 32

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("order_offset", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("profile_offset", T.LongType()),
    ]
)
ENRICHED_SCHEMA = T.StructType(list(USER_ORDERS.fields) + [T.StructField("profile", T.StringType())])
PAID_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("products", T.ArrayType(T.StringType())),
        T.StructField("amount", T.DoubleType()),
        T.StructField("profile", T.StringType()),
        T.StructField("order_offset", T.LongType()),
        T.StructField("payment_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def tagged_union(**streams: DataFrame) -> DataFrame:
    """One stream of several topics: each row tagged with its topic in ``_topic``."""
    out = None
    for name, df in streams.items():
        tagged = df.withColumn("_topic", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def _part(batch: DataFrame, topic: str, schema: T.StructType) -> DataFrame:
    return batch.filter(F.col("_topic") == topic).select(*schema.fieldNames())


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def _slot(span: timedelta) -> Column:
    """The number of the time slot that a row's ``ts`` lies in."""
    return F.floor(F.unix_micros("ts") / F.lit(_micros(span)))


def _user_group() -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(USER_PARTS))


def _advance_clocks(batch: DataFrame, left: BatchState) -> None:
    """Greatest event time seen on each topic, in microseconds."""
    for row in batch.groupBy("_topic").agg(F.max(F.unix_micros("ts")).alias("newest")).collect():
        known = left.values.get(row["_topic"])
        left.values[row["_topic"]] = row["newest"] if known is None else max(known, row["newest"])


def _needed_versions(versions: DataFrame, until: int | None) -> DataFrame:
    """Each user's newest version of up to ``until``, and all later ones."""
    if until is None:
        return versions
    is_old = F.unix_micros("ts") <= until
    return last_per_key(versions.filter(is_old), "key", ["ts", "offset"]).unionByName(versions.filter(~is_old))


def _ready_orders(batch: DataFrame, left: BatchState, lateness: timedelta, grace: timedelta) -> tuple[DataFrame, DataFrame]:
    """Store new profile versions; return the orders that can be joined now and their users' versions."""
    _advance_clocks(batch, left)
    left.add("profiles", _part(batch, "profiles", PROFILE_CHANGES).filter("key is not null"), _user_group())
    orders, slot = _part(batch, "orders", USER_ORDERS), _slot(SLOT)
    mark = left.values.get("profiles")
    limit = None if mark is None else (mark - _micros(lateness)) // _micros(SLOT)
    passed = [] if limit is None else [p for p in left.parts("waiting") if p < limit]
    is_due = F.lit(False) if limit is None else slot < limit
    ready = left.read("waiting", USER_ORDERS, passed).unionByName(orders.filter(is_due)).filter("key is not null")
    left.drop("waiting", passed)
    left.add("waiting", orders.filter(~is_due), slot)
    groups = [r["g"] for r in ready.select(_user_group().alias("g")).distinct().collect()]
    versions = left.read("profiles", PROFILE_CHANGES, groups)
    # An order is on time up to ``grace`` behind the newest one; those waiting may be older still.
    newest = left.values.get("orders")
    waiting = min(left.parts("waiting"), default=None)
    bounds = [newest - _micros(grace)] if newest is not None else []
    bounds += [waiting * _micros(SLOT)] if waiting is not None else []
    until = min(bounds, default=None)
    left.merge("profiles", PROFILE_CHANGES, _user_group(), lambda rows: _needed_versions(rows, until))
    return ready, versions


def _profile_rows(orders: DataFrame, versions: DataFrame) -> DataFrame:
    return attach_profile(orders, versions).select(
        F.col("offset").alias("order_offset"), "order_id", "key", F.col("p_profile").alias("profile"), F.col("p_offset").alias("profile_offset")
    )


def profile_join_batch(batch: DataFrame, batch_id: int, state: str, output: str, lateness: timedelta = PROFILE_LATENESS) -> None:
    """Join the orders whose time the profile watermark has passed; keep the rest waiting."""
    left = BatchState(batch.sparkSession, state, batch_id)
    ready, versions = _ready_orders(batch, left, lateness, grace=lateness)
    write_batch(_profile_rows(ready, versions), output, batch_id)
    left.commit()


def start_profile_join(orders: DataFrame, profiles: DataFrame, output: str, state: str, checkpoint: str, trigger: dict | None = None):
    """Join the order stream with the profile changelog stream as of each order's time."""
    stream = tagged_union(orders=orders, profiles=profiles)
    return start(stream, "orders_with_profile", checkpoint, lambda b, i: profile_join_batch(b, i, state, output), trigger=trigger)


def _take_waiting(spark: SparkSession, state: str) -> tuple[BatchState | None, DataFrame | None]:
    """The newest state without the orders that still wait in it, and these orders."""
    left = BatchState.newest(spark, state)
    if left is None or not left.parts("waiting"):
        return None, None
    waiting = left.read("waiting", USER_ORDERS)
    left.drop("waiting", left.parts("waiting"))
    return left, waiting


def flush_profile_join(spark: SparkSession, state: str, output: str) -> None:
    """At the end of a finite run, join the orders still waiting with the final versions."""
    left, waiting = _take_waiting(spark, state)
    if left is not None:
        write_batch(_profile_rows(waiting, left.read("profiles", PROFILE_CHANGES)), f"{output}_flushed", left.batch_id)
        left.commit()


def read_profile_join(spark: SparkSession, output: str) -> DataFrame:
    flushed = read_batches(spark, f"{output}_flushed", MATCH_SCHEMA)
    return read_batches(spark, output, MATCH_SCHEMA).unionByName(flushed).drop("batch_id")


# Paid orders ----------------------------------------------------------------


def _enrich(ready: DataFrame, versions: DataFrame, discounts: DataFrame) -> DataFrame:
    with_profile = attach_profile(ready, versions)
    return apply_discount(with_profile, discounts).select(*USER_ORDERS.fieldNames(), F.col("p_profile").alias("profile"))


def _near(hours: set[int]) -> set[int]:
    """These hours and those next to them, which hold every match within the band."""
    return {near for hour in hours for near in (hour - 1, hour, hour + 1)}


def _matches(left: BatchState, new_orders: set[int], new_payments: set[int]) -> DataFrame:
    """Pairs of which this batch has added at least one side, given the hours it has added to."""
    pairs = match_payments(
        left.read("enriched", ENRICHED_SCHEMA, added=True), left.read("payments", PAYMENTS, _near(new_orders))
    ).unionByName(
        match_payments(left.read("enriched", ENRICHED_SCHEMA, _near(new_payments), added=False), left.read("payments", PAYMENTS, added=True))
    )
    return pairs.select(
        "order_id",
        "user_id",
        "products",
        "amount",
        "profile",
        F.col("offset").alias("order_offset"),
        F.col("pay_offset").alias("payment_offset"),
        F.greatest("ts", "pay_ts").alias("ts"),
    )


def _drop_before(left: BatchState, table: str, bound: int) -> None:
    """Drop the hours whose last row, with the band, lies before ``bound``."""
    hour = _micros(HOUR)
    left.drop(table, [h for h in left.parts(table) if (h + 1) * hour + _micros(BAND) < bound])


def paid_orders_batch(
    batch: DataFrame,
    batch_id: int,
    state: str,
    output: str,
    restored: DataFrame | None = None,
    lateness: timedelta = PROFILE_LATENESS,
    grace: timedelta = JOIN_GRACE,
) -> None:
    """Enrich released orders, match them with stored and new PAID payments, drop old hours.

    ``restored`` is the discount table as read from its topic before the run.
    """
    left = BatchState(batch.sparkSession, state, batch_id)
    ready, versions = _ready_orders(batch, left, lateness, grace)
    updates = _part(batch, "discounts", DISCOUNT_RATES) if "factor" in batch.columns else None
    discounts = left.read("discounts", DISCOUNT_RATES)
    for more in (restored, updates):
        discounts = discounts if more is None else discounts.unionByName(more)
    left.replace("discounts", last_per_key(discounts))
    discounts = left.read("discounts", DISCOUNT_RATES)

    order_hours = left.add("enriched", _enrich(ready, versions, discounts), _slot(HOUR))
    payments = _part(batch, "payments", PAYMENTS).filter((F.col("status") == PAID) & F.col("key").isNotNull())
    payment_hours = left.add("payments", payments, _slot(HOUR))
    write_batch(_matches(left, order_hours, payment_hours), output, batch_id)

    if left.values.get("payments") is not None:
        _drop_before(left, "enriched", left.values["payments"] - _micros(grace))
    if left.values.get("orders") is not None:
        waiting = [p * _micros(SLOT) for p in left.parts("waiting")]
        _drop_before(left, "payments", min([left.values["orders"] - _micros(grace), *waiting]))
    left.merge("enriched", ENRICHED_SCHEMA, _slot(HOUR), lambda rows: rows)
    left.merge("payments", PAYMENTS, _slot(HOUR), lambda rows: rows)
    left.commit()


def start_paid_orders(
    orders: DataFrame,
    profiles: DataFrame,
    discounts: DataFrame,
    payments: DataFrame,
    output: str,
    state: str,
    checkpoint: str,
    discount_updates: DataFrame | None = None,
    trigger: dict | None = None,
):
    """Run the paid-orders job continuously over the order, profile and payment streams.

    ``discounts`` is the discount topic as a table of its records, not a
    stream.  It is read to its end here, before any order is handled, at every
    start and restart.  ``discount_updates``, a stream of the same topic, adds
    what arrives later; records that both hold count once.
    """
    spark = discounts.sparkSession
    table = work_path(spark, "discounts")
    last_per_key(discounts.select(*DISCOUNT_RATES.fieldNames())).write.parquet(table)
    restored = spark.read.schema(DISCOUNT_RATES).parquet(table)
    streams = {"orders": orders, "profiles": profiles, "payments": payments}
    if discount_updates is not None:
        streams["discounts"] = discount_updates
    return start(
        tagged_union(**streams), "paid_orders", checkpoint, lambda b, i: paid_orders_batch(b, i, state, output, restored), trigger=trigger
    )


def flush_paid_orders(spark: SparkSession, state: str, output: str) -> None:
    """At the end of a finite run, enrich the waiting orders and match them with stored payments.

    The orders stay in the state, so that payments of a later run still meet them.
    """
    left, waiting = _take_waiting(spark, state)
    if left is not None:
        discounts, versions = left.read("discounts", DISCOUNT_RATES), left.read("profiles", PROFILE_CHANGES)
        hours = left.add("enriched", _enrich(waiting.filter("key is not null"), versions, discounts), _slot(HOUR))
        write_batch(_matches(left, hours, set()), f"{output}_flushed", left.batch_id)
        left.commit()


def read_paid_orders(spark: SparkSession, output: str) -> DataFrame:
    flushed = read_batches(spark, f"{output}_flushed", PAID_SCHEMA)
    return read_batches(spark, output, PAID_SCHEMA).unionByName(flushed).drop("batch_id")
