"""Jobs from wire records and influence scores equal plain folds over the same rows."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from keyline.operators.influence import influence
from keyline.plans import feed
from keyline.sources.tables import WIRE_RECORDS, read_table
from keyline.streaming.feed import read_released_partitions, resequence_partitions_batch


def released_by_fold(decoded):
    """Per partition, the first arrivals of the numbers below its first missing one."""
    firsts = defaultdict(dict)
    for r in sorted((r for r in decoded if r.topic == "social.messages" and r.seq is not None), key=lambda r: r.offset):
        firsts[r.partition_id].setdefault(r.seq, r)
    for rows in firsts.values():
        n = 1
        while n in rows:
            yield rows[n]
            n += 1


def deliveries_by_fold(decoded):
    followers = defaultdict(set)
    for r in released_by_fold(decoded):
        if r.kind == "Follow":
            yield r.partition_id, r.seq, r.to_user, r.offset, r.kind
            followers[r.partition_id, r.to_user].add(r.from_user)
        elif r.kind == "Unfollow":
            followers[r.partition_id, r.to_user].discard(r.from_user)
        elif r.kind == "Update":
            for user in followers[r.partition_id, r.from_user]:
                yield r.partition_id, r.seq, user, r.offset, r.kind


def paid_by_fold(decoded):
    rows = defaultdict(list)
    for r in decoded:
        if r.status != "rejected" and r.key_text is not None:
            rows[r.topic].append(r)
    factors = {r.key_text: r.factor for r in sorted(rows["shop.discounts"], key=lambda r: (r.offset, r.partition_id))}
    profiles, payments = defaultdict(list), defaultdict(list)
    for r in rows["shop.user-profiles"]:
        profiles[r.key_text].append((r.ts, r.offset, r.partition_id, r.profile))
    for r in rows["shop.payments"]:
        if r.payment_status == "PAID":
            payments[r.key_text].append(r)
    for o in rows["shop.orders"]:
        current = max((p for p in profiles[o.key_text] if p[0] <= o.ts), key=lambda p: p[:3], default=(None,) * 4)[3]
        if o.status == "ok" and current is not None and factors.get(current) is not None:
            for p in payments[o.order_id]:
                if abs(p.ts - o.ts) <= timedelta(minutes=5):
                    amount = pytest.approx(o.amount * factors[current])
                    yield (o.partition_id, o.offset, p.partition_id, p.offset), (o.order_id, current, amount, max(o.ts, p.ts))


def test_partitions_are_resequenced_apart_and_once(spark, tmp_path):
    # Records made up for this test: (partition, offset, seq).
    batches = [[(0, 0, 1), (0, 1, 3), (1, 0, 2)], [(0, 2, 2), (0, 3, 3)], [(1, 1, 1), (0, 4, 4)], [(1, 2, 4), (2, 0, 5)], []]
    out, state, emitted = str(tmp_path / "out"), str(tmp_path / "state"), []
    for i, rows in enumerate(batches):
        records = [("social.messages", p, o, None, s.to_bytes(8, "big"), b'{"Update":{"from":1}}') for p, o, s in rows]
        for _ in range(2):  # a repeated batch replaces its first attempt
            resequence_partitions_batch(spark.createDataFrame(records, WIRE_RECORDS), i, state, out)
        emitted.append(sorted((r.partition_id, r.seq, r.offset) for r in read_released_partitions(spark, out).collect()))
    assert emitted[0] == [(0, 1, 0)]
    assert emitted[1] == [(0, 1, 0), (0, 2, 2), (0, 3, 1)]
    assert emitted[-1] == emitted[2] == [(0, 1, 0), (0, 2, 2), (0, 3, 1), (0, 4, 4), (1, 1, 1), (1, 2, 0)]


def exact_influence(links):
    users = sorted({u for link in links for u in link})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    flow = np.zeros((n, n))
    for follower, followee in links:
        flow[at[followee], at[follower]] = 1.0
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1.0 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


def test_influence_solves_its_equations(spark):
    # A self-follow, a ring with a branch, and a star whose centre follows nobody.
    links = [(1, 1), (2, 3), (4, 3), (3, 5), (5, 2), *((i, 100) for i in range(101, 140))]
    got = {r.user_id: r for r in influence(spark.createDataFrame(links, "follower long, followee long")).collect()}
    expected = exact_influence(links)
    assert set(got) == set(expected)
    for user, score in expected.items():
        assert got[user].influence == pytest.approx(score, rel=1e-3)
        assert got[user].follower_count == sum(b == user for _, b in links)
        assert got[user].following_count == sum(a == user for a, _ in links)


def test_influence_without_links(spark):
    assert influence(spark.createDataFrame([], "follower long, followee long")).count() == 0


def test_influence_of_the_feed(spark, sf0001):
    links = [(f, r.followee) for r in feed.follower_table(spark, sf0001).collect() for f in r.followers]
    got = {r.user_id: r.influence for r in feed.user_influence(spark, sf0001).collect()}
    assert got == pytest.approx(exact_influence(links), rel=1e-3)


def test_influence_settles_soon_where_links_run_back_and_forth(spark):
    # A star and a ring of four: influence circles in both of them.
    links = [link for i in range(1, 40) for link in ((0, i), (i, 0))] + [(50, 51), (51, 52), (52, 53), (53, 50), (60, 50), (60, 0)]
    scored = influence(spark.createDataFrame(links, "follower long, followee long"), max_steps=60)
    assert {r.user_id: r.influence for r in scored.collect()} == pytest.approx(exact_influence(links), rel=1e-3)
