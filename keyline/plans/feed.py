"""The social feed: follower sets, delivery of notices and updates, resequencing.

Messages are ``Connect(user)``, ``Follow(from, to)``, ``Unfollow(from, to)``
and ``Update(from)``.  Follows and unfollows fold into the follower set of
each followee; every Follow notifies its followee, and every Update reaches
the author's followers of that moment.  The fold runs in arrival order
(``offset``) by default, or in producer order (``seq``) over resequenced
messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import membership as M
from keyline.operators.influence import influence
from keyline.operators import sequencing as S
from keyline.operators.scans import DEFAULT_WIDTH
from keyline.operators.selection import kth_smallest
from keyline.operators.transforms import keep_kinds, route
from keyline.session import work_path
from keyline.sinks import write_branches, write_keyed_table, write_ordered
from keyline.sources.tables import read_table

MESSAGE_COLUMNS = ["offset", "seq", "kind", "from_user", "to_user", "ts"]

# Branches of the message router, tested in this order; the rest go to "default".
ROUTES = [
    ("graph", (M.FOLLOW, M.UNFOLLOW)),
    ("updates", (M.UPDATE,)),
    ("connects", (M.CONNECT,)),
]


def deliveries(messages: DataFrame, order: str = "offset", width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per (message, recipient): follow notices to the followee, updates to followers.

    Follower sets are taken just before each update in ``order``.  Returns
    the message columns plus ``recipient``.
    """
    cols = [c for c in MESSAGE_COLUMNS if c in messages.columns]
    notices = messages.filter(
        (F.col("kind") == M.FOLLOW) & F.col("from_user").isNotNull() & F.col("to_user").isNotNull()
    ).select(*cols, F.col("to_user").alias("recipient"))
    updates = messages.filter((F.col("kind") == M.UPDATE) & F.col("from_user").isNotNull()).select(*cols)
    reached = M.followers_at(updates, messages, "from_user", order, width).select(*cols, F.col("follower").alias("recipient"))
    return notices.unionByName(reached)


def senders(messages: DataFrame) -> DataFrame:
    """Follow and Update messages re-keyed by their sender."""
    return messages.filter(F.col("kind").isin(M.FOLLOW, M.UPDATE) & F.col("from_user").isNotNull()).select(
        "offset", F.col("from_user").alias("sender"), "kind", "to_user", "ts"
    )


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


# Jobs over the stored topic tables ------------------------------------------


def follow_unfollow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the follow and unfollow messages."""
    return keep_kinds(_messages(spark, data_dir), [M.FOLLOW, M.UNFOLLOW]).select(*MESSAGE_COLUMNS)


def messages_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow and update messages keyed by their sender."""
    return senders(_messages(spark, data_dir))


def follower_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Final follower set of every followee, folded in arrival order; written keyed by followee."""
    table = M.follower_sets(_messages(spark, data_dir), "offset")
    path = output_dir or work_path(spark, "follower_table")
    write_keyed_table(table, path, ["followee"])
    return spark.read.parquet(path)


def follower_table_compaction(
    spark: SparkSession, data_dir: str, cut: int | None = None, output_dir: str | None = None
) -> DataFrame:
    """Compact the follower table's changelog, and bring it up to date as after a restart.

    The messages up to ``cut`` (by default the middle arrival position) are
    compacted and written with the offset they cover.  The table is restored
    from there, and only the messages after that offset are applied.
    """
    messages = _messages(spark, data_dir)
    path = output_dir or work_path(spark, "follower_log")
    if cut is None:
        total = messages.count()
        cut = kth_smallest(messages, "offset", total // 2) if total else 0
    covered = M.compacted_follower_log(messages.filter(F.col("offset") <= cut)).withColumn("covers", F.lit(cut).cast("bigint"))
    write_keyed_table(covered, f"{path}/compacted", ["followee"])
    saved = spark.read.parquet(f"{path}/compacted").drop("covers")
    restored = M.restore_follower_log(saved, messages.filter(F.col("offset") > cut))
    write_keyed_table(restored, f"{path}/restored", ["followee"])
    return spark.read.parquet(f"{path}/restored").select("followee", "offset", "followers", "follower_count")


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's influence in the final follower graph, with the links to and from the user."""
    links = M.edge_events(_messages(spark, data_dir)).groupBy("follower", "followee").agg(
        F.max_by("is_follow", "offset").alias("member")
    )
    return influence(links.filter("member").select("follower", "followee"))


def followers_as_of(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """The follower table as it stood at an arrival position.

    ``cut`` defaults to the offset at position ``n // 2`` (0-based) of the
    messages in offset order, found without a global sort.
    """
    messages = _messages(spark, data_dir)
    if cut is None:
        total = messages.count()
        cut = kth_smallest(messages, "offset", total // 2) if total else 0
    return M.follower_sets(messages.filter(F.col("offset") <= cut), "offset")


def follower_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each follow or unfollow, the followee's follower count."""
    return M.follower_count_changes(_messages(spark, data_dir), "offset")


def deliver_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Deliver notices and updates, one row per recipient; written keyed by recipient."""
    out = deliveries(_messages(spark, data_dir), "offset").select(
        "offset", "recipient", "seq", "kind", "from_user", "to_user", "ts"
    )
    path = output_dir or work_path(spark, "deliveries")
    write_keyed_table(out, path, ["recipient"], unique=False)
    return spark.read.parquet(path)


def inbox_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient: follow notices, updates and their total received."""
    d = deliveries(_messages(spark, data_dir), "offset")
    return d.groupBy("recipient").agg(
        F.sum((F.col("kind") == M.FOLLOW).cast("bigint")).alias("notices"),
        F.sum((F.col("kind") == M.UPDATE).cast("bigint")).alias("updates"),
        F.count(F.lit(1)).alias("total"),
    )


def update_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every update, how many followers it reached."""
    messages = _messages(spark, data_dir)
    updates = messages.filter((F.col("kind") == M.UPDATE) & F.col("from_user").isNotNull()).select("offset", "from_user")
    return M.update_reach(updates, messages, "from_user", "offset").select(
        "offset", F.col("from_user").alias("author"), "reach"
    )


def messages_with_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each follow and update message with its sender's follower set just before it."""
    messages = _messages(spark, data_dir)
    return M.follower_lists_at(senders(messages), messages, "sender", "offset").select(
        "offset", "sender", "kind", "to_user", "followers", "follower_count"
    )


def resequence_messages(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Release the gap-free run of sequence numbers from 1; written with its position."""
    released = S.resequence(_messages(spark, data_dir), "seq", "offset").select(*MESSAGE_COLUMNS)
    path = output_dir or work_path(spark, "resequenced")
    write_ordered(released.select("seq", "offset", "kind", "from_user", "to_user", "ts"), path, "seq")
    return spark.read.parquet(path)


def sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message labelled in_order, early or stale."""
    return S.audit(_messages(spark, data_dir), "seq", "offset").select("offset", "seq", "status")


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages held back behind the first missing sequence number."""
    return S.pending(_messages(spark, data_dir), "seq", "offset").select(
        "seq", "offset", "kind", "from_user", "to_user", "ts", "gap"
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of sequence numbers that never arrived."""
    return S.gap_runs(_messages(spark, data_dir), "seq")


def ordered_follower_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower table folded in producer sequence order over resequenced messages."""
    released = S.resequence(_messages(spark, data_dir), "seq", "offset")
    return M.follower_sets(released, "seq")


def ordered_feed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries computed over resequenced messages in producer order."""
    released = S.resequence(_messages(spark, data_dir), "seq", "offset")
    return deliveries(released, "seq").select("seq", "recipient", "offset", "kind", "from_user", "to_user", "ts")


def route_messages(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Route each message to one named branch by kind and write each branch to its own folder."""
    branches = [(name, F.col("kind").isin(*kinds)) for name, kinds in ROUTES]
    routed = route(_messages(spark, data_dir), branches)
    path = output_dir or work_path(spark, "routes")
    write_branches(routed, path, "branch")
    return spark.read.parquet(path).select("offset", "branch")
