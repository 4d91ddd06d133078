"""Bucketed scans and fan-out agree with sequential Python models.

Tiny bucket widths force many buckets per key, so the carry between buckets
is exercised as it would be on large data.
"""

import random

import pytest
from pyspark.sql import functions as F

import builders as B
from keyline.operators import membership as M
from keyline.operators.scans import neighbour, running_max_before, running_sum
from keyline.operators.selection import kth_smallest
from keyline.plans.feed import deliveries


def _events(seed, n=120, keys=3):
    rnd = random.Random(seed)
    offsets = rnd.sample(range(1000), n)
    return [(o, rnd.randrange(keys), rnd.randrange(100)) for o in offsets]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_sum_and_max(spark, width):
    rows = _events(width)
    df = spark.createDataFrame(rows, "o long, k long, v long")
    got = {r.o: (r.s, r.m) for r in running_max_before(
        running_sum(df, ["k"], ["o"], "v", "s", width), ["k"], ["o"], "v", "m", width).collect()}
    for o, k, v in rows:
        before = [x for (oo, kk, x) in rows if kk == k and oo < o]
        assert got[o] == (sum(before) + v, max(before) if before else None)


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_neighbours(spark, width):
    rows = _events(width + 1)
    df = spark.createDataFrame(rows, "o long, k long, v long")
    prev = neighbour(df, ["k"], ["o"], ["v"], "p", "previous", width)
    got = {r.o: (r.p.v if r.p else None, r.n.v if r.n else None) for r in neighbour(prev, ["k"], ["o"], ["v"], "n", "next", width).collect()}
    for o, k, _ in rows:
        same = sorted((oo, x) for (oo, kk, x) in rows if kk == k)
        i = [oo for oo, _ in same].index(o)
        want_p = same[i - 1][1] if i > 0 else None
        want_n = same[i + 1][1] if i + 1 < len(same) else None
        assert got[o] == (want_p, want_n)


def _random_feed(seed, n=150, users=6):
    rnd = random.Random(seed)
    rows = []
    for o in range(n):
        kind = rnd.choice(["Follow", "Follow", "Unfollow", "Update", "Update", "Connect"])
        a, b = rnd.randrange(users), rnd.randrange(users)
        rows.append((o * 3, o + 1, kind, a, b if kind in ("Follow", "Unfollow") else None))
    return rows


def _model_deliveries(rows):
    sets, out = {}, []
    for o, _, kind, a, b in sorted(rows):
        if kind == "Follow":
            out.append((o, b))
            sets.setdefault(b, set()).add(a)
        elif kind == "Unfollow":
            sets.setdefault(b, set()).discard(a)
        elif kind == "Update":
            out.extend((o, f) for f in sets.get(a, ()))
    return sorted(out), sets


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 4), (3, 50), (4, 10_000)])
def test_delivery_and_sets_match_sequential_model(spark, seed, width):
    rows = _random_feed(seed)
    df = B.messages(spark, rows)
    want, sets = _model_deliveries(rows)
    got = sorted((r.offset, r.recipient) for r in deliveries(df, "offset", width).collect())
    assert got == want
    table = {r.followee: r.followers for r in M.follower_sets(df).collect()}
    assert table == {k: sorted(v) for k, v in sets.items()}
    reach = {r.offset: r.reach for r in M.update_reach(df.filter("kind = 'Update'"), df, "from_user", "offset", width).collect()}
    per_update = {}
    for o, _ in want:
        per_update[o] = per_update.get(o, 0) + 1
    for o, _, kind, _, _ in rows:
        if kind == "Update":
            assert reach[o] == per_update.get(o, 0)


def _generated_rows(plan):
    """Rows that the explodes of an executed plan have made."""
    name = plan.nodeName()
    below = [plan.executedPlan()] if name == "AdaptiveSparkPlan" else [plan.plan()] if name.endswith("QueryStage") else []
    children = plan.children()
    below += [children.apply(i) for i in range(children.size())]
    own = plan.metrics().apply("numOutputRows").value() if name == "Generate" else 0
    return own + sum(_generated_rows(node) for node in below)


def test_follower_lists_of_a_popular_user(spark):
    # User 0 posts 300 updates while 500 others come and go; each update has a set of its own.
    rnd = random.Random(5)
    rows = [("Follow", u, 0) for u in range(1, 501)]
    for _ in range(300):
        rows += [("Update", 0, None), (rnd.choice(["Follow", "Unfollow"]), rnd.randrange(520), 0)]
    rows += [("Update", 7, None), ("Follow", 0, 7), ("Update", 7, None)]
    df = B.messages(spark, [(i, i + 1, *row) for i, row in enumerate(rows)])
    lists = M.follower_lists_at(df.filter("kind = 'Update'"), df, "from_user")
    got = {r.offset: (r.followers, r.follower_count) for r in lists.collect()}
    sets, want = {}, {}
    for i, (kind, a, b) in enumerate(rows):
        if kind == "Update":
            want[i] = (sorted(sets.get(a, ())), len(sets.get(a, ())))
        elif kind == "Follow":
            sets.setdefault(b, set()).add(a)
        else:
            sets[b].discard(a)
    assert got == want
    # The sets have some 100,000 entries, but not each is a row of its own on the way.
    assert 0 < _generated_rows(lists._jdf.queryExecution().executedPlan()) < sum(n for _, n in want.values()) / 10


def test_kth_smallest_narrows_without_collecting_everything(spark):
    df = spark.range(0, 200_000).withColumn("v", (F.col("id") * 7919) % 200_003)
    values = sorted(r.v for r in df.select("v").collect())
    for k in (0, 1234, 100_000, 199_999):
        assert kth_smallest(df, "v", k) == values[k]


@pytest.mark.parametrize("width", [1, 9])
def test_global_running_max_has_no_key(spark, width):
    rows = _events(width + 7, n=80, keys=1)
    df = spark.createDataFrame([(o, v) for o, _, v in rows], "o long, v long")
    got = {r.o: r.m for r in running_max_before(df, [], ["o"], "v", "m", width).collect()}
    for o, _, _ in rows:
        before = [v for (oo, _, v) in rows if oo < o]
        assert got[o] == (max(before) if before else None)
