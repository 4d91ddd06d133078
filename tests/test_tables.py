"""Changelog tables: latest value, tombstones, compaction and idempotent merges."""

import builders as B
from keyline.operators.tables import last_per_key, latest_table, merge_updates


def _rows(df):
    return sorted((r.key, r.profile, r.offset) for r in df.select("key", "profile", "offset").collect())


def test_latest_value_and_tombstones(spark):
    log = B.profiles(
        spark,
        [(0, 0, "a", "x"), (1, 1, "a", "y"), (2, 2, "b", "x"), (3, 3, "b", None), (4, 4, "c", None), (5, 5, "c", "z"), (6, 6, "A", "q")],
    )
    assert _rows(latest_table(log)) == [("A", "q", 6), ("a", "y", 1), ("c", "z", 5)]


def test_compaction_keeps_tombstones_and_reads_the_same(spark):
    log = B.profiles(spark, [(0, 0, "a", "x"), (1, 1, "b", "x"), (2, 2, "b", None), (3, 3, "a", "x")])
    compacted = last_per_key(log)
    assert _rows(compacted) == [("a", "x", 3), ("b", None, 2)]
    assert _rows(latest_table(compacted)) == _rows(latest_table(log))


def test_merge_is_an_idempotent_upsert(spark):
    log = B.profiles(spark, [(0, 0, "a", "x"), (1, 1, "b", "x"), (2, 2, "c", "x"), (3, 3, "a", "y"), (4, 4, "b", None), (5, 5, "d", "w")])
    table = latest_table(log.filter("offset < 3")).select("key", "profile", "offset", "ts")
    batch = log.filter("offset >= 3")
    once = merge_updates(table, batch)
    twice = merge_updates(once, batch)
    assert _rows(once) == _rows(latest_table(log)) == [("a", "y", 3), ("c", "x", 2), ("d", "w", 5)]
    assert _rows(twice) == _rows(once)
