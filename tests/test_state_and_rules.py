"""State that empties between micro-batches, and rules that small inputs can break."""

import os
import time

import builders
import pytest
from pyspark.sql import functions as F

from keyline.functions.text import words
from keyline.operators.selection import kth_smallest
from keyline.plans import orders as plans_orders
from keyline.plans import words as plans_words
from keyline.plans.orders import distinct_buyers
from keyline.sources.tables import FEED_MESSAGES, USER_ORDERS
from keyline.streaming import enrich, feed, orders
from keyline.streaming.state import MERGE_AT, BatchState


def _messages(spark, rows):
    """rows: (offset, seq)."""
    df = spark.createDataFrame(rows, "offset long, seq long")
    return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_MESSAGES))


def test_each_number_is_released_once(spark, tmp_path):
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    for batch, rows in enumerate([[(1, 1), (2, 3)], [(3, 2)], [(4, 4)], [(5, 3), (6, 6)]]):
        feed.resequence_batch(_messages(spark, rows), batch, state, out)
        if batch == 1:
            assert feed.read_held(spark, state).count() == 0
    assert sorted(r.seq for r in feed.read_released(spark, out).collect()) == [1, 2, 3, 4]
    assert [r.seq for r in feed.read_held(spark, state).collect()] == [6]


def test_windows_past_their_grace_leave_the_state(spark, tmp_path):
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    for batch in range(MERGE_AT):
        rows = [(batch, 5 * batch, "k", "o", "u", ["p"], 1.0)]
        orders.windowed_counts_batch(builders.orders(spark, rows), batch, state, out, grace_seconds=10)
    assert [r.product_count for r in orders.read_window_counts(spark, out).orderBy("window_start").collect()] == [2, 2, 2, 2]
    kept = BatchState.newest(spark, state).read("windows", orders.WINDOW_SCHEMA)
    assert sorted(r.window_start.second for r in kept.collect()) == [20, 30]


def test_waiting_orders_are_flushed_once(spark, tmp_path):
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    order = spark.sql("select 1L offset, timestamp'2026-03-02 10:00:00' ts, 'u' key, 'o1' order_id, 'u' user_id, array('p') products, 1D amount")
    profile = spark.sql("select 1L offset, timestamp'2026-03-02 09:30:00' ts, 'u' key, 'gold' profile")
    stream = enrich.tagged_union(orders=order.select(*USER_ORDERS.fieldNames()), profiles=profile)
    enrich.profile_join_batch(stream, 0, state, out)
    assert enrich.read_profile_join(spark, out).count() == 0
    for _ in range(2):
        enrich.flush_profile_join(spark, state, out)
    later = stream.withColumn("ts", F.expr("ts + interval 9 hours")).where("_topic = 'profiles'")
    enrich.profile_join_batch(later, 1, state, out)
    assert [(r.order_id, r.profile) for r in enrich.read_profile_join(spark, out).collect()] == [("o1", "gold")]


def test_long_separator_runs_take_linear_time(spark):
    line = spark.createDataFrame([("語" * 40_000 + "a",), ("a, b. ",)], "t string")
    start = time.monotonic()
    assert [r[0] for r in line.select(words(F.col("t"))).collect()] == [["", "a"], ["a", "b"]]
    assert time.monotonic() - start < 30


def test_the_empty_user_counts(spark):
    orders = spark.createDataFrame([("", ["p", "q"]), ("u", ["q"])], "user_id string, products array<string>")
    assert {r.product: round(r.buyers) for r in distinct_buyers(orders).collect()} == {"p": 1, "q": 2}


def test_kth_smallest(spark):
    numbers = [-5, 3, 3, 10**15, 7, None, 0]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    assert [kth_smallest(df, "n", k) for k in range(6)] == sorted(n for n in numbers if n is not None)
    with pytest.raises(ValueError):
        kth_smallest(df, "n", 6)


def test_producer_counts_add_up_to_the_word_count(spark, sf0001):
    by_producer = plans_words.word_count_by_producer(spark, sf0001)
    total = by_producer.groupBy("word").agg(F.sum("count").alias("count"))
    expected = plans_words.word_count(spark, sf0001)
    assert total.exceptAll(expected).count() == expected.exceptAll(total).count() == 0
    assert by_producer.where("producer is null").count() > 0 and by_producer.where("producer = ''").count() > 0


def test_discount_cost_covers_every_paid_order(spark, sf0001):
    rows = plans_orders.discount_cost_by_day(spark, sf0001).collect()
    factors = {r.key: r.factor for r in plans_orders.discount_table(spark, sf0001).collect()}
    assert sum(r.order_count for r in rows) == plans_orders.paid_orders(spark, sf0001).select("order_id").distinct().count() > 0
    assert all(r.net_amount == pytest.approx(r.gross_amount * factors[r.profile]) for r in rows)
