"""Set-membership folds over follow/unfollow events, and fan-out to members.

The feed keeps, per followee, the set of followers: a Follow adds the
follower, an Unfollow removes it, removing a non-member changes nothing, and
events are applied in a given order (arrival ``offset``, or ``seq`` after
resequencing).  Since every event sets an edge's state outright, the state of
edge ``(followee, follower)`` at any point is decided by its last event
before that point.  That turns the sequential fold into relational steps:

* final sets: the last event per edge (a partial aggregate), then the members
  per followee;
* sets "as of" a message: each Follow opens a membership interval that lasts
  until the edge's next event.  A query point (an update, a message) at
  order ``o`` sees the follower iff ``start < o <= end``.

Fan-out never joins a followee's messages with all of its intervals (a
celebrity would make that quadratic).  Query points of an author are ranked
1, 2, 3, ... in order; an interval covers a contiguous rank range
``[lo, hi]``, found with two skew-safe running counts, and exploding that
range yields exactly the delivered rows.  Work is proportional to input plus
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.scans import DEFAULT_WIDTH, neighbour, running_sum

FOLLOW = "Follow"
UNFOLLOW = "Unfollow"
UPDATE = "Update"
CONNECT = "Connect"

# Ranks that one row of a follower's range is expanded to at a time.
PIECE = 4096
# Points in a row whose follower sets are built from one shared list; divides PIECE.
BLOCK = 64


def edge_events(messages: DataFrame, order: str = "offset") -> DataFrame:
    """Follow and Unfollow messages with both users set, as edge events.

    Columns: ``followee`` (to_user), ``follower`` (from_user), ``is_follow``
    and the order column.
    """
    return messages.filter(
        F.col("kind").isin(FOLLOW, UNFOLLOW) & F.col("from_user").isNotNull() & F.col("to_user").isNotNull()
    ).select(
        F.col("to_user").alias("followee"),
        F.col("from_user").alias("follower"),
        (F.col("kind") == FOLLOW).alias("is_follow"),
        F.col(order),
    )


def follower_sets(messages: DataFrame, order: str = "offset") -> DataFrame:
    """Fold follow/unfollow events into the final follower set of every followee.

    One row per followee that appears in any event: ``followee``,
    ``followers`` (ascending, no repeats, possibly empty) and
    ``follower_count``.
    """
    edges = edge_events(messages, order)
    last = edges.groupBy("followee", "follower").agg(F.max_by("is_follow", order).alias("member"))
    return (
        last.groupBy("followee")
        .agg(F.array_sort(F.collect_list(F.when(F.col("member"), F.col("follower")))).alias("followers"))
        .withColumn("follower_count", F.size("followers").cast("bigint"))
    )


def compacted_follower_log(messages: DataFrame, order: str = "offset") -> DataFrame:
    """The last changelog record of every followee: its follower set and the event behind it.

    The columns of ``follower_sets`` plus the order column.  An empty set is
    a value, so its followee stays.
    """
    return _sets_with_position(_last_edge_events(messages, order), order)


def restore_follower_log(compacted: DataFrame, later: DataFrame, order: str = "offset") -> DataFrame:
    """Apply later messages to a compacted follower log.

    Only the sets of followees that the later messages touch are opened and
    built again; all others are taken over as they are.
    """
    changes = _last_edge_events(later, order)
    touched = changes.select("followee").distinct()
    members = compacted.join(touched, "followee", "left_semi").select(
        "followee", F.explode("followers").alias("follower"), F.lit(True).alias("member"), order
    )
    unchanged = members.join(changes, ["followee", "follower"], "left_anti")
    rebuilt = _sets_with_position(unchanged.unionByName(changes), order)
    return compacted.join(touched, "followee", "left_anti").select(rebuilt.columns).unionByName(rebuilt)


def _last_edge_events(messages: DataFrame, order: str) -> DataFrame:
    return edge_events(messages, order).groupBy("followee", "follower").agg(
        F.max_by("is_follow", order).alias("member"), F.max(order).alias(order)
    )


def _sets_with_position(edges: DataFrame, order: str) -> DataFrame:
    members = F.collect_list(F.when(F.col("member"), F.col("follower")))
    return (
        edges.groupBy("followee")
        .agg(F.max(order).alias(order), F.array_sort(members).alias("followers"))
        .withColumn("follower_count", F.size("followers").cast("bigint"))
    )


def follower_count_changes(messages: DataFrame, order: str = "offset", width: int = DEFAULT_WIDTH) -> DataFrame:
    """After each follow/unfollow event, the size of the followee's set.

    Columns: the order column, ``followee``, ``kind``, ``follower_count``.
    A repeated follow or an unfollow of a non-member repeats the count.
    """
    edges = edge_events(messages, order)
    with_prev = neighbour(edges, ["followee", "follower"], [order], ["is_follow"], "_prev", "previous", width)
    was_member = F.coalesce(F.col("_prev.is_follow"), F.lit(False))
    delta = F.col("is_follow").cast("int") - was_member.cast("int")
    counted = running_sum(with_prev.withColumn("_delta", delta), ["followee"], [order], "_delta", "follower_count", width)
    return counted.select(
        F.col(order),
        "followee",
        F.when(F.col("is_follow"), F.lit(FOLLOW)).otherwise(F.lit(UNFOLLOW)).alias("kind"),
        "follower_count",
    )


def membership_intervals(messages: DataFrame, order: str = "offset") -> DataFrame:
    """Intervals during which a follower belongs to a followee's set.

    Each Follow event opens an interval at its order; it ends at the edge's
    next event (any kind) or stays open (``end`` null).  A point ``o`` is
    inside when ``start < o <= end``.  Consecutive intervals of one edge
    never overlap, so a point meets each follower at most once.
    """
    # One follower has few events with one followee, so a plain window is not skewed.
    following = F.lead(order).over(Window.partitionBy("followee", "follower").orderBy(order))
    return edge_events(messages, order).withColumn("end", following).filter("is_follow").select(
        "followee", "follower", F.col(order).alias("start"), "end"
    )


def _covered_ranks(points: DataFrame, messages: DataFrame, author: str, order: str, width: int):
    """Rank the points of each author and list, per follower, the rank ranges it covers.

    Returns ``(ranked, bounds)``: the points with ``_rank`` (1, 2, 3, ...
    per author in order) and rows ``(author, follower, _lo, _hi, _total)``: the
    follower was a member for the points from ``_lo`` to ``_hi``, of ``_total``.
    """
    intervals = membership_intervals(messages, order)
    p = points.filter(F.col(author).isNotNull())
    ranked = running_sum(p.withColumn("_one", F.lit(1)), [author], [order], "_one", "_rank", width).drop("_one")
    # Rank space: lo = (points at or before start) + 1, hi = points at or before end.
    markers = intervals.select(
        F.col("followee").alias(author), "follower", F.col("start").alias("_at"), F.lit("s").alias("_edge"), "start", "end"
    ).unionByName(
        intervals.filter(F.col("end").isNotNull()).select(
            F.col("followee").alias(author), "follower", F.col("end").alias("_at"), F.lit("e").alias("_edge"), "start", "end"
        )
    )
    # A point may sit at a marker's order (a self-follow, or a Follow that
    # both ends an interval and is a point); points sort first there, so a
    # marker's count includes the point at its own order.
    timeline = (
        p.select(author, F.col(order).alias("_at"), F.lit(0).alias("_tie"), F.lit(1).alias("_w"))
        .withColumn("follower", F.lit(None).cast("bigint"))
        .withColumn("_edge", F.lit(None).cast("string"))
        .withColumn("start", F.lit(None).cast(intervals.schema["start"].dataType))
        .withColumn("end", F.lit(None).cast(intervals.schema["end"].dataType))
        .unionByName(markers.withColumn("_tie", F.lit(1)).withColumn("_w", F.lit(0)))
    )
    counted = running_sum(timeline, [author], ["_at", "_tie"], "_w", "_upto", width).filter(F.col("_edge").isNotNull())
    totals = p.groupBy(author).agg(F.count(F.lit(1)).alias("_total"))
    bounds = (
        counted.groupBy(author, "follower", "start")
        .agg(
            F.max(F.when(F.col("_edge") == "s", F.col("_upto"))).alias("_lo"),
            F.max(F.when(F.col("_edge") == "e", F.col("_upto"))).alias("_hi"),
            F.max(F.col("end").isNull()).alias("_open"),
        )
        .join(totals, author)
        .select(
            author,
            "follower",
            (F.col("_lo") + 1).alias("_lo"),
            F.when(F.col("_open"), F.col("_total")).otherwise(F.col("_hi")).alias("_hi"),
            "_total",
        )
        .filter(F.col("_hi") >= F.col("_lo"))
    )
    return ranked, bounds


def _cut_ranges(bounds: DataFrame, size: int) -> DataFrame:
    """Cut rank ranges at the multiples of ``size``; ``_piece`` numbers the pieces."""
    pieces = bounds.withColumn("_piece", F.explode(F.sequence(F.expr(f"_lo div {size}"), F.expr(f"_hi div {size}"))))
    start = F.col("_piece") * size
    return pieces.withColumns({"_lo": F.greatest("_lo", start), "_hi": F.least("_hi", start + (size - 1))})


def followers_at(
    points: DataFrame,
    messages: DataFrame,
    author: str,
    order: str = "offset",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Pair each query point with every follower its author had just before it.

    ``points`` are rows with an ``author`` column and a unique ``order``
    column; the follower sets come from the follow/unfollow events of
    ``messages`` in ``order``.  Returns the point's columns plus
    ``follower``, one row per (point, follower); points of authors without
    followers give no row.  The join is one-to-many on ``(author, rank)``;
    AQE splits a rank with very many followers across tasks.
    """
    ranked, bounds = _covered_ranks(points, messages, author, order, width)
    # In pieces, so that no array grows with the number of points that a follower was there for.
    covered = _cut_ranges(bounds, PIECE).select(author, "follower", F.explode(F.sequence("_lo", "_hi")).alias("_rank"))
    return ranked.join(covered, [author, "_rank"]).drop("_rank")


def follower_lists_at(
    points: DataFrame,
    messages: DataFrame,
    author: str,
    order: str = "offset",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Attach to each point its author's follower set just before it.

    Adds ``followers`` (ascending, empty when there are none) and
    ``follower_count``; every point with a non-null author is kept.

    The sets of a popular author's points hold far more entries than there are
    follows, so they are not put together one by one.  ``BLOCK`` points in a row
    share the followers that stay through all of them; only those who come or
    go in between are looked at for each point.
    """
    ranked, bounds = _covered_ranks(points, messages, author, order, width)
    block_start = F.col("_piece") * BLOCK
    stays = (F.col("_lo") <= F.greatest(F.lit(1), block_start)) & (F.col("_hi") >= F.least("_total", block_start + (BLOCK - 1)))
    blocks = (
        _cut_ranges(_cut_ranges(bounds, PIECE), BLOCK)
        .groupBy(author, "_piece")
        .agg(
            F.collect_list(F.when(stays, F.col("follower"))).alias("_staying"),
            F.collect_list(F.when(~stays, F.struct("follower", "_lo", "_hi"))).alias("_moving"),
        )
    )
    present = F.filter("_moving", lambda m: (m["_lo"] <= F.col("_rank")) & (m["_hi"] >= F.col("_rank")))
    followers = F.concat("_staying", F.array_compact(F.transform(present, lambda m: m["follower"])))
    return (
        ranked.withColumn("_piece", F.expr(f"_rank div {BLOCK}"))
        .join(blocks, [author, "_piece"], "left")
        .withColumn("followers", F.coalesce(F.sort_array(followers), F.array().cast("array<bigint>")))
        .withColumn("follower_count", F.size("followers").cast("bigint"))
        .drop("_rank", "_piece", "_staying", "_moving")
    )


def update_reach(
    updates: DataFrame,
    messages: DataFrame,
    author: str,
    order: str = "offset",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``reach``: the size of the author's follower set just before each point.

    Counts intervals with ``start < o <= end`` as ``#(start < o) - #(end <
    o)`` with one running sum, without listing the followers.
    """
    intervals = membership_intervals(messages, order)
    p = updates.filter(F.col(author).isNotNull())
    marks = intervals.select(F.col("followee").alias(author), F.col("start").alias("_at"), F.lit(1).alias("_w")).unionByName(
        intervals.filter(F.col("end").isNotNull()).select(
            F.col("followee").alias(author), F.col("end").alias("_at"), F.lit(-1).alias("_w")
        )
    )
    cols = p.columns
    timeline = p.select(
        F.struct(*cols).alias("_row"), F.col(author).alias("_a"), F.col(order).alias("_at"), F.lit(0).alias("_tie"), F.lit(0).alias("_w")
    ).unionByName(
        marks.select(
            F.lit(None).cast(p.select(F.struct(*cols)).schema[0].dataType).alias("_row"),
            F.col(author).alias("_a"),
            "_at",
            F.lit(1).alias("_tie"),
            "_w",
        )
    )
    # Points sort before markers at the same order, so a marker at exactly o
    # (start == o, or end == o) is not yet counted for the point.
    counted = running_sum(timeline, ["_a"], ["_at", "_tie"], "_w", "reach", width)
    return counted.filter(F.col("_tie") == 0).select(*[F.col("_row").getField(c).alias(c) for c in cols], "reach")
