"""Streaming feed jobs: resequencing, sequence audit, follower table, delivery.

These operators carry state that Spark's built-in stateful operators do not
express (a next expected number with a buffer, a follower set as of each
message), so each runs as a ``foreachBatch`` job that applies the batch
operators of ``keyline.operators`` to the micro-batch and the parts of the
state that it touches (see ``keyline.streaming.state``):

* the numbers that have arrived are kept as runs, so this state grows with the
  number of gaps, not of messages;
* messages held back behind a gap lie in ranges of numbers, and only ranges
  from which messages are released are read;
* the edges of the follower graph lie in groups of followees, as additions and
  removals, so that one follow never rewrites a popular user's set.

A batch replayed after a failure or restart gives the same output and state:
nothing is lost and nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.operators import membership as M
from keyline.operators import sequencing as S
from keyline.operators.scans import running_max_before
from keyline.plans.feed import deliveries
from keyline.plans.records import MESSAGES, decode_records
from keyline.sources.tables import FEED_MESSAGES
from keyline.streaming.sinks import read_batches, start, write_batch
from keyline.streaming.state import BatchState

# Numbers of a sequence whose held messages share a part, and groups of followees.
NUMBERS_PER_PART = 1 << 20
FOLLOWEE_PARTS = 64

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("followee", T.LongType()),
        T.StructField("follower", T.LongType()),
        T.StructField("is_follow", T.BooleanType()),
        T.StructField("offset", T.LongType()),
    ]
)
RELEASED_SCHEMA = T.StructType([FEED_MESSAGES[c] for c in ("seq", "offset", "kind", "from_user", "to_user", "ts")])
# The partition is the sequence that a message belongs to.
PARTITION_SCHEMA = T.StructType([T.StructField("partition_id", T.LongType()), *RELEASED_SCHEMA.fields])
RUN_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("partition_id", "low", "high")])
LABEL_SCHEMA = T.StructType(
    [T.StructField("offset", T.LongType()), T.StructField("seq", T.LongType()), T.StructField("status", T.StringType())]
)
DELIVERY_SCHEMA = T.StructType(
    [T.StructField("offset", T.LongType()), T.StructField("recipient", T.LongType())]
    + [FEED_MESSAGES[c] for c in ("seq", "kind", "from_user", "to_user", "ts")]
)

# Added to the offsets of follows carried in from earlier batches: they come before any
# offset of the batch, and the followers of one user stay spread over many order values.
CARRIED_IN = -(1 << 62)


# Resequencer ---------------------------------------------------------------


def _expected(runs: DataFrame, start_at: int, name: str) -> DataFrame:
    """The next expected number of every sequence whose first number has arrived."""
    return runs.filter(F.col("low") == start_at).select("partition_id", (F.col("high") + 1).alias(name))


def _release(rows: DataFrame, state: BatchState, start_at: int) -> DataFrame:
    """The messages that can be released now; early ones are held in the state."""
    part = F.floor(F.col("seq") / F.lit(NUMBERS_PER_PART))
    columns = PARTITION_SCHEMA.fieldNames()
    first = F.lit(start_at).cast("bigint")
    known = state.read("arrived", RUN_SCHEMA)
    due = F.coalesce("_due", first)
    fresh = rows.filter(F.col("seq") >= start_at).join(_expected(known, start_at, "_due"), "partition_id", "left").filter(F.col("seq") >= due)
    state.replace("arrived", S.merge_runs(known.unionByName(S.number_runs(fresh, "partition_id")), "partition_id"))

    arrived = state.read("arrived", RUN_SCHEMA)
    limits = (
        arrived.select("partition_id")
        .distinct()
        .join(_expected(known, start_at, "_due"), "partition_id", "left")
        .join(_expected(arrived, start_at, "_upto"), "partition_id", "left")
        .select("partition_id", due.alias("_due"), F.coalesce("_upto", first).alias("_upto"))
    )
    judged = fresh.drop("_due").join(limits, "partition_id")
    state.add("held", judged.filter(F.col("seq") >= F.col("_upto")).select(columns), part)

    # Ranges of numbers from which a sequence has moved on, and the lowest one still needed.
    ranges = F.expr(f"sequence(_due div {NUMBERS_PER_PART}, (_upto - 1) div {NUMBERS_PER_PART})")
    passed = {r["p"] for r in limits.filter("_upto > _due").select(F.explode(ranges).alias("p")).distinct().collect()}
    early = state.read("held", PARTITION_SCHEMA, passed, added=False).join(limits, "partition_id").filter("seq >= _due")
    released = early.unionByName(judged).filter(F.col("seq") < F.col("_upto")).select(columns)

    lowest = limits.agg(F.min("_upto")).first()[0]
    if lowest is not None:
        state.drop("held", [p for p in state.parts("held") if p < lowest // NUMBERS_PER_PART])

    def still_held(held: DataFrame) -> DataFrame:
        above = held.join(limits, "partition_id").filter(F.col("seq") >= F.col("_upto")).select(columns)
        return S.first_arrivals_per(above, "partition_id")

    state.merge("held", PARTITION_SCHEMA, part, still_held)
    return S.first_arrivals_per(released, "partition_id")


def resequence_batch(batch: DataFrame, batch_id: int, state: str, output: str, start_at: int = 1) -> None:
    """Release the next gap-free run from the held messages plus this micro-batch."""
    left = BatchState(batch.sparkSession, state, batch_id)
    rows = batch.withColumn("partition_id", F.lit(0).cast("bigint")).select(PARTITION_SCHEMA.fieldNames())
    released = _release(rows, left, start_at).select(RELEASED_SCHEMA.fieldNames())
    write_batch(released.repartitionByRange("seq").sortWithinPartitions("seq"), output, batch_id)
    left.commit()


def start_resequencer(messages: DataFrame, output: str, state: str, checkpoint: str, trigger: dict | None = None):
    """Emit messages in gap-free sequence order, holding early ones in state."""
    return start(messages, "resequence", checkpoint, lambda b, i: resequence_batch(b, i, state, output), trigger=trigger)


def resequence_partitions_batch(batch: DataFrame, batch_id: int, state: str, output: str, start_at: int = 1) -> None:
    """Release each partition's next gap-free run; ``batch`` holds undecoded message records."""
    left = BatchState(batch.sparkSession, state, batch_id)
    rows = decode_records(batch.filter(F.col("topic") == MESSAGES)).select(PARTITION_SCHEMA.fieldNames())
    released = _release(rows, left, start_at)
    order = ["partition_id", "seq"]
    write_batch(released.repartitionByRange(*order).sortWithinPartitions(*order), output, batch_id)
    left.commit()


def start_partition_resequencer(records: DataFrame, output: str, state: str, checkpoint: str, trigger: dict | None = None):
    """Emit each partition's messages in gap-free order; a gap in one never holds up another."""
    return start(
        records, "resequence_partitions", checkpoint, lambda b, i: resequence_partitions_batch(b, i, state, output), trigger=trigger
    )


def read_released_partitions(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, PARTITION_SCHEMA).drop("batch_id")


def read_released(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, RELEASED_SCHEMA).drop("batch_id")


def read_held(spark: SparkSession, state: str, start_at: int = 1) -> DataFrame:
    """Messages still held back in the resequencer's newest saved state, one per number."""
    left = BatchState.newest(spark, state)
    if left is None:
        return spark.createDataFrame([], RELEASED_SCHEMA)
    due = _expected(left.read("arrived", RUN_SCHEMA), start_at, "_due")
    held = left.read("held", PARTITION_SCHEMA).join(due, "partition_id", "left").filter("_due is null or seq >= _due")
    return S.first_arrivals_per(held.drop("_due"), "partition_id").select(RELEASED_SCHEMA.fieldNames())


# Sequence audit ------------------------------------------------------------


def audit_batch(batch: DataFrame, batch_id: int, state: str, output: str, start_at: int = 1) -> None:
    """Label this micro-batch's messages against the numbers that arrived before it."""
    left = BatchState(batch.sparkSession, state, batch_id)
    known = left.read("arrived", RUN_SCHEMA)
    rows = batch.select("offset", "seq")
    firsts = rows.filter(F.col("seq") >= start_at).groupBy("seq").agg(F.min("offset").alias("_first"))
    # A number has arrived before if the last run that begins at or below it reaches it.
    runs = known.select(F.col("low").alias("seq"), F.lit(0).alias("_kind"), "high")
    both = firsts.withColumn("_kind", F.lit(1)).unionByName(runs, allowMissingColumns=True)
    reached = running_max_before(both, [], ["seq", "_kind"], "high", "_reach").filter("_kind = 1")
    new = reached.filter("_reach is null or _reach < seq").select(F.lit(0).cast("bigint").alias("partition_id"), "seq", "_first").persist()
    try:
        left.replace("arrived", S.merge_runs(known.unionByName(S.number_runs(new, "partition_id")), "partition_id"))
        due = _expected(left.read("arrived", RUN_SCHEMA), start_at, "due").first()
        # Below the next expected number every lower one has arrived; was one of them later?
        below = new.filter(F.col("seq") < (start_at if due is None else due["due"]))
        ranked = running_max_before(below, [], ["seq"], "_first", "_lower")
        in_order = ranked.filter("_lower is null or _lower < _first").select("seq", F.lit(S.IN_ORDER).alias("_status"))
        labels = new.select("seq", F.col("_first").alias("offset")).join(in_order, "seq", "left")
        labels = labels.withColumn("_status", F.coalesce("_status", F.lit(S.EARLY)))
        status = F.coalesce("_status", F.lit(S.STALE)).alias("status")
        write_batch(rows.join(labels, ["seq", "offset"], "left").select("offset", "seq", status), output, batch_id)
    finally:
        new.unpersist()
    left.commit()


def start_audit(messages: DataFrame, output: str, state: str, checkpoint: str, trigger: dict | None = None):
    """Label messages in order, early or stale as they arrive."""
    return start(messages, "sequence_audit", checkpoint, lambda b, i: audit_batch(b, i, state, output), trigger=trigger)


def read_labels(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, LABEL_SCHEMA).drop("batch_id")


# Follower graph -------------------------------------------------------------


def _group(followee: str = "followee") -> Column:
    """The part of the edge table that holds a followee's edges."""
    return F.pmod(F.xxhash64(followee), F.lit(FOLLOWEE_PARTS))


def _last_events(edges: DataFrame) -> DataFrame:
    """The last event of every edge."""
    last = edges.groupBy("followee", "follower").agg(F.max_by("is_follow", "offset").alias("is_follow"), F.max("offset").alias("offset"))
    return last.select(EDGE_SCHEMA.fieldNames())


def _needed_events(edges: DataFrame) -> DataFrame:
    """The current followers, and one removal of each followee that has none, so that it stays in the table."""
    last = _last_events(edges)
    members = last.filter("is_follow")
    removals = last.filter("not is_follow").groupBy("followee").agg(F.max_by("follower", "offset").alias("follower"), F.max("offset").alias("offset"))
    alone = removals.join(members.select("followee").distinct(), "followee", "left_anti").withColumn("is_follow", F.lit(False))
    return members.unionByName(alone)


def _save_edges(messages: DataFrame, left: BatchState) -> None:
    left.add("edges", _last_events(M.edge_events(messages, "offset")), _group())
    left.merge("edges", EDGE_SCHEMA, _group(), _needed_events)


def follower_table_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    """Add this micro-batch's follows and unfollows to the follower table."""
    left = BatchState(batch.sparkSession, output, batch_id)
    _save_edges(batch, left)
    left.commit()


def start_follower_table(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Keep the follower table up to date, as additions to and removals from each followee's set."""
    return start(messages, "follower_table", checkpoint, lambda b, i: follower_table_batch(b, i, output), trigger=trigger)


def read_follower_table(spark: SparkSession, output: str) -> DataFrame:
    """The current follower set of every followee."""
    left = BatchState.newest(spark, output)
    edges = spark.createDataFrame([], EDGE_SCHEMA) if left is None else left.read("edges", EDGE_SCHEMA)
    followers = F.array_sort(F.collect_list(F.when(F.col("is_follow"), F.col("follower"))))
    table = _last_events(edges).groupBy("followee").agg(followers.alias("followers"))
    return table.withColumn("follower_count", F.size("followers").cast("bigint"))


def deliver_batch(batch: DataFrame, batch_id: int, state: str, output: str) -> None:
    """Deliver this micro-batch's notices and updates, seeing follows of lower offset.

    Only the groups of followees whose members posted an update are read.
    """
    left = BatchState(batch.sparkSession, state, batch_id)
    msgs = batch.select(*FEED_MESSAGES.fieldNames())
    authors = msgs.filter((F.col("kind") == M.UPDATE) & F.col("from_user").isNotNull()).select(F.col("from_user").alias("followee")).distinct()
    touched = [r["p"] for r in authors.select(_group().alias("p")).distinct().collect()]
    edges = left.read("edges", EDGE_SCHEMA, touched).join(authors, "followee", "left_semi")
    carried = _last_events(edges).filter("is_follow").select(
        (F.col("offset") + F.lit(CARRIED_IN)).alias("offset"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(M.FOLLOW).alias("kind"),
        F.col("follower").alias("from_user"),
        F.col("followee").alias("to_user"),
        F.lit(None).cast("timestamp").alias("ts"),
    )
    out = deliveries(carried.unionByName(msgs), "offset").filter(F.col("offset") > CARRIED_IN // 2)
    write_batch(out.select(*DELIVERY_SCHEMA.fieldNames()), output, batch_id)
    _save_edges(msgs, left)
    left.commit()


def start_delivery(messages: DataFrame, output: str, state: str, checkpoint: str, trigger: dict | None = None):
    """Deliver follow notices and updates continuously."""
    return start(messages, "deliver_feed", checkpoint, lambda b, i: deliver_batch(b, i, state, output), trigger=trigger)


def read_deliveries(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, DELIVERY_SCHEMA).drop("batch_id")
