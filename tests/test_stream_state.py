"""State of streaming jobs: small batches give the batch job's result, and the state stays small."""

import os
import random

import builders
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from keyline.sources.tables import PROFILE_CHANGES, USER_ORDERS
from keyline.streaming import enrich, feed, state
from keyline.streaming.state import MERGE_AT, BatchState

NUMBER = T.StructType([T.StructField("n", T.LongType())])


def _numbers(spark, numbers):
    return spark.createDataFrame([(n,) for n in numbers], NUMBER)


def _add(spark, path, batch_id, numbers, merged=lambda rows: rows):
    left = BatchState(spark, path, batch_id)
    left.add("t", _numbers(spark, numbers), F.col("n") % 2)
    left.merge("t", NUMBER, F.col("n") % 2, merged)
    left.commit()


def _read(spark, path, **chosen):
    return sorted(r.n for r in BatchState.newest(spark, path).read("t", NUMBER, **chosen).collect())


def test_a_repeated_batch_leaves_the_same_state(spark, tmp_path):
    path = str(tmp_path)
    for batch_id, numbers in enumerate([[1, 2], [3], [4, 5]]):
        for _ in range(2):
            _add(spark, path, batch_id, numbers)
    assert _read(spark, path) == [1, 2, 3, 4, 5]
    assert _read(spark, path, parts=[0]) == [2, 4]


def test_parts_are_merged_and_old_folders_deleted(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    for batch_id in range(2 * MERGE_AT):
        _add(spark, path, batch_id, [2 * batch_id], merged=lambda rows: rows.agg(F.max("n").alias("n")))
    assert len(_read(spark, path)) <= MERGE_AT
    folders = [f for f in os.listdir(f"{path}/t") if os.path.exists(f"{path}/t/{f}/part=0")]
    assert len(folders) <= MERGE_AT + 2
    assert len([f for f in os.listdir(f"{path}/catalogue") if f.endswith(".json") and f[0] != "."]) == 2
    # A restarted job deletes nothing that another process has written.
    monkeypatch.setattr(state, "_written", set())
    before = set(os.listdir(f"{path}/catalogue"))
    _add(spark, path, 2 * MERGE_AT, [1])
    assert before < set(os.listdir(f"{path}/catalogue"))


def test_a_missing_catalogue_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="4.json"):
        BatchState(spark, str(tmp_path), 5)


def test_an_emptied_table_is_empty(spark, tmp_path):
    left = BatchState(spark, str(tmp_path), 0)
    left.replace("t", _numbers(spark, [1]))
    left.commit()
    left = BatchState(spark, str(tmp_path), 1)
    left.replace("t", _numbers(spark, []))
    left.commit()
    assert _read(spark, str(tmp_path)) == []


def _shuffled_messages(rng, n):
    """(offset, seq, kind, from, to): numbers arrive out of order, some twice, one never."""
    numbers = sorted(range(-1, n), key=lambda s: s + rng.choice([0, 0, 0, 3, 40])) + [5, 5]
    numbers.insert(n // 2, 7)
    kinds = ["Follow", "Follow", "Unfollow", "Update", "Update", "Connect"]
    return [(o, s, rng.choice(kinds), rng.randrange(6), rng.randrange(6)) for o, s in enumerate(numbers) if s != n - 20]


def test_one_follow_adds_one_row(spark, tmp_path):
    path = str(tmp_path)
    crowd = [(i, i, "Follow", 1000 + i, 1) for i in range(500)]
    feed.follower_table_batch(builders.messages(spark, crowd), 0, path)
    feed.follower_table_batch(builders.messages(spark, [(900, 900, "Follow", 7, 1)]), 1, path)
    feed.follower_table_batch(builders.messages(spark, [(901, 901, "Unfollow", 7, 1), (902, 902, "Unfollow", 7, 2)]), 2, path)
    left = BatchState.newest(spark, path)
    assert left.read("edges", feed.EDGE_SCHEMA, added=None).count() == 503
    table = {r.followee: r.follower_count for r in feed.read_follower_table(spark, path).collect()}
    assert table == {1: 500, 2: 0}


def _orders(spark, rows):
    return builders.orders(spark, [(o, s, "u", f"o{o}", "u", ["p"], 10.0) for o, s in rows]).select(*USER_ORDERS.fieldNames())


def test_profile_versions_expire(spark, tmp_path):
    out, path = str(tmp_path / "out"), str(tmp_path / "state")
    sizes = []
    for batch_id in range(2 * MERGE_AT):
        # Both users change their profile in every hour; one order an hour.
        at = 3600 * batch_id
        profiles = builders.profiles(spark, [(2 * batch_id, at, "u", f"p{batch_id}"), (2 * batch_id + 1, at, "v", None)])
        stream = enrich.tagged_union(orders=_orders(spark, [(batch_id, at + 1)]), profiles=profiles)
        enrich.profile_join_batch(stream, batch_id, path, out)
        sizes.append(BatchState.newest(spark, path).read("profiles", PROFILE_CHANGES).count())
    assert max(sizes) <= 2 * (MERGE_AT + 3)
    enrich.flush_profile_join(spark, path, out)
    found = {r.order_offset: r.profile for r in enrich.read_profile_join(spark, out).collect()}
    assert found == {i: f"p{i}" for i in range(2 * MERGE_AT)}


def test_paid_orders_know_all_discounts_and_outlive_a_flush(spark, tmp_path):
    out, path = str(tmp_path / "out"), str(tmp_path / "state")
    discounts = builders.discounts(spark, [(1, "gold", 0.9), (9, "gold", 0.5)])
    profile = builders.profiles(spark, [(1, -60, "u", "gold")])
    paid = builders.payments(spark, [(1, 30, "o1", "PAID"), (2, 30, "o1", "paid")])
    first = enrich.tagged_union(orders=_orders(spark, [(1, 0), (2, 10)]), profiles=profile, payments=paid)
    enrich.paid_orders_batch(first, 0, path, out, discounts)
    assert enrich.read_paid_orders(spark, out).count() == 0
    enrich.flush_paid_orders(spark, path, out)
    enrich.flush_paid_orders(spark, path, out)
    later = enrich.tagged_union(orders=_orders(spark, []), profiles=profile.limit(0), payments=builders.payments(spark, [(3, 40, "o2", "PAID")]))
    enrich.paid_orders_batch(later, 1, path, out, discounts)
    found = sorted((r.order_id, r.payment_offset, r.amount) for r in enrich.read_paid_orders(spark, out).collect())
    assert found == [("o1", 1, 5.0), ("o2", 3, 5.0)]
