"""Influence of users in a follower graph: a link from an influential follower counts for more.

A user's influence is the share of time that a reader spends there who, at
each step, goes on to a random user that the present one follows, and with
probability ``1 - damping``, or where the present one follows nobody, to any
user at random.

Users whom nobody follows all have the same influence, so only the others and
the links between them take part in the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import work_path


# Steps after which influence that circles among 1, 2, 3, 4, 6 or 12 users is back where it was.
CIRCLE = 12


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, max_steps: int = 500) -> DataFrame:
    """Score both ends of all links (``follower``, ``followee``, each pair once).

    Returns ``user_id``, ``influence``, ``follower_count`` and
    ``following_count``; no links give no rows.  The scores sum to 1.

    Each step passes every score on along the links and stores the result, so
    a lost machine costs one step.  No score is further from the exact one
    than the greatest change of a step, divided by the part that every user
    gets at random; the steps end when that ratio is within ``tolerance``.

    What circles in small closed groups fades by ``damping`` a step only.  After
    14, 28, 56, ... steps it is taken out at once, by comparing the scores with
    those of ``CIRCLE`` steps before, when it was at the same place.
    """
    spark = links.sparkSession
    path = work_path(spark, "influence")
    links.write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    ends = links.select(F.col("followee").alias("user_id"), F.lit(1).alias("to"), F.lit(0).alias("by")).unionByName(
        links.select(F.col("follower").alias("user_id"), F.lit(0).alias("to"), F.lit(1).alias("by"))
    )
    degrees = ends.groupBy("user_id").agg(F.sum("to").alias("follower_count"), F.sum("by").alias("following_count"))
    degrees.write.parquet(f"{path}/users")
    users = spark.read.parquet(f"{path}/users")
    n = users.count()
    if n == 0:
        return users.select("user_id", F.lit(0.0).alias("influence"), "follower_count", "following_count")
    ends_of = users.select(F.col("user_id").alias("follower"), "following_count", (F.col("follower_count") == 0).cast("int").alias("unfollowed"))
    links.join(ends_of, "follower").write.partitionBy("unfollowed").parquet(f"{path}/known")
    known = spark.read.parquet(f"{path}/known")
    fans = known.filter("unfollowed = 1").groupBy(F.col("followee").alias("user_id")).agg(F.sum(1 / F.col("following_count")).alias("fans"))
    links = known.filter("unfollowed = 0").select("follower", "followee")
    start = users.filter("follower_count > 0").join(fans, "user_id", "left").select(
        "user_id", "following_count", F.coalesce("fans", F.lit(0.0)).alias("fans"), F.lit(1.0 / n).alias("influence")
    )
    start.write.parquet(f"{path}/start")
    scores = spark.read.parquet(f"{path}/start")
    at_random = (1 - damping) / n
    idle = F.sum(F.when(F.col("following_count") == 0, F.col("influence")).otherwise(0.0)).alias("idle")
    lost = [scores.agg(idle).first()["idle"]]
    # The influence of a user whom nobody follows, after each step.
    least = [1.0 / n]
    fading, take_out = damping**CIRCLE, CIRCLE + 2
    for step in range(1, max_steps + 1):
        base = at_random + damping * lost[-1] / n
        given = scores.filter("following_count > 0").select(
            F.col("user_id").alias("follower"), (F.col("influence") / F.col("following_count")).alias("share")
        )
        received = links.join(given, "follower").groupBy(F.col("followee").alias("user_id")).agg(F.sum("share").alias("received"))
        following = scores.join(received, "user_id", "left").select(
            "user_id",
            "following_count",
            "fans",
            (F.lit(base) + damping * (F.coalesce("received", F.lit(0.0)) + least[-1] * F.col("fans"))).alias("influence"),
            F.col("influence").alias("before"),
        )
        following.write.parquet(f"{path}/step={step}")
        scores = spark.read.parquet(f"{path}/step={step}")
        seen = scores.agg(idle, F.max(F.abs(F.col("influence") - F.col("before"))).alias("change")).first()
        if max(seen["change"], abs(base - least[-1])) <= tolerance * at_random:
            return users.join(scores.select("user_id", "influence"), "user_id", "left").select(
                "user_id", F.coalesce("influence", F.lit(base)).alias("influence"), "follower_count", "following_count"
            )
        lost.append(seen["idle"])
        least.append(base)
        if step == take_out:
            earlier = spark.read.parquet(f"{path}/step={step - CIRCLE}").select("user_id", F.col("influence").alias("earlier"))
            scores = scores.join(earlier, "user_id").select(
                "user_id", "following_count", "fans", ((F.col("influence") - fading * F.col("earlier")) / (1 - fading)).alias("influence")
            )
            for values in (lost, least):
                values.append((values[-1] - fading * values[-1 - CIRCLE]) / (1 - fading))
            take_out *= 2
    raise RuntimeError(f"influence did not settle within {max_steps} steps")
