"""The classic cases of the three applications, and one edge case per rule."""

from pyspark.sql import functions as F

import builders as B
from keyline.functions.text import words
from keyline.operators import membership as M
from keyline.plans.feed import deliveries
from keyline.plans.orders import attach_profile, apply_discount, match_payments, paid_order_rows
from keyline.plans.words import count_words


def test_word_count_golden(spark):
    df = B.lines(spark, ["Hello Kafka Streams", "All streams lead to Kafka", "Join Kafka Summit"])
    got = {r.word: r["count"] for r in count_words(df).collect()}
    assert got == {"kafka": 3, "streams": 2, "all": 1, "hello": 1, "join": 1, "lead": 1, "summit": 1, "to": 1}


def test_tokeniser_follows_java_split(spark):
    cases = {
        " a b": ["", "a", "b"],
        "a b.": ["a", "b"],
        "": [""],
        "!!!": [],
        "Café naïve": ["caf", "na", "ve"],
        "It's\ta test\r\n": ["it", "s", "a", "test"],
        "   ": [],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "text string")
    got = {r.text: r.w for r in df.select("text", words(F.col("text")).alias("w")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


G3 = [
    (0, 1, "Follow", 1, 2),
    (1, 2, "Follow", 1, 3),
    (2, 3, "Follow", 4, 2),
    (3, 4, "Follow", 2, 5),
    (4, 5, "Follow", 4, 5),
    (5, 1, "Follow", 3, 5),
    (6, 1, "Unfollow", 2, 5),
]


def test_follower_table_golden(spark):
    got = {r.followee: r.followers for r in M.follower_sets(B.messages(spark, G3)).collect()}
    assert got == {2: [1, 4], 3: [1], 5: [3, 4]}


G4 = [
    (0, 1, "Follow", 1, 2),
    (1, 2, "Follow", 1, 3),
    (2, 3, "Follow", 4, 2),
    (3, 3, "Update", 2, None),
    (4, 4, "Follow", 2, 5),
    (5, 4, "Update", 5, None),
    (6, 5, "Follow", 4, 5),
    (7, 1, "Follow", 3, 5),
    (8, 1, "Unfollow", 2, 5),
    (9, 4, "Update", 5, None),
]


def test_delivery_golden(spark):
    got = sorted((r.offset, r.recipient) for r in deliveries(B.messages(spark, G4)).collect())
    assert got == [(0, 2), (1, 3), (2, 2), (3, 1), (3, 4), (4, 5), (5, 2), (6, 5), (7, 5), (9, 3), (9, 4)]


def test_repeated_follow_and_lonely_unfollow(spark):
    df = B.messages(spark, [(0, 1, "Follow", 1, 2), (1, 2, "Follow", 1, 2), (2, 3, "Update", 2, None)])
    got = sorted((r.offset, r.kind, r.recipient) for r in deliveries(df).collect())
    assert got == [(0, "Follow", 2), (1, "Follow", 2), (2, "Update", 1)]
    alone = B.messages(spark, [(0, 1, "Unfollow", 1, 2)])
    assert [(r.followee, r.followers) for r in M.follower_sets(alone).collect()] == [(2, [])]
    assert deliveries(alone).count() == 0


def test_self_follow_is_a_member(spark):
    df = B.messages(spark, [(0, 1, "Follow", 7, 7), (1, 2, "Update", 7, None), (2, 3, "Follow", 7, 7)])
    got = sorted((r.offset, r.recipient) for r in deliveries(df).collect())
    assert got == [(0, 7), (1, 7), (2, 7)]
    lists = {r.offset: r.followers for r in M.follower_lists_at(
        df.filter("kind in ('Follow','Update')").withColumnRenamed("from_user", "sender"), df, "sender").collect()}
    assert lists == {0: [], 1: [7], 2: [7]}


def _order_inputs(spark):
    orders = B.orders(
        spark,
        [
            (10, 10, "u1", "o1", "u1", ["a"], 100.0),
            (11, 30, "u1", "o2", "u1", ["b"], 100.0),
            (12, 50, "u1", "o3", "u1", ["c"], 100.0),
            (13, 5, "u2", "o4", "u2", ["d"], 100.0),
            (14, 60, None, "o5", "u3", ["e"], 100.0),
        ],
    )
    profiles = B.profiles(spark, [(0, 0, "u1", "A"), (1, 20, "u1", "B"), (2, 40, "u1", None), (3, 10, "u2", "A")])
    return orders, profiles


def test_profile_as_of_join(spark):
    orders, profiles = _order_inputs(spark)
    inner = {r.order_id: r.p_profile for r in attach_profile(orders, profiles).collect()}
    assert inner == {"o1": "A", "o2": "B"}
    left = {r.order_id: r.p_profile for r in attach_profile(orders, profiles, how="left").collect()}
    assert left == {"o1": "A", "o2": "B", "o3": None, "o4": None, "o5": None}


def test_profile_change_at_the_same_instant_counts(spark):
    orders = B.orders(spark, [(5, 20, "u1", "o1", "u1", [], 1.0)])
    profiles = B.profiles(spark, [(0, 0, "u1", "A"), (9, 20, "u1", "B")])
    assert [r.p_profile for r in attach_profile(orders, profiles).collect()] == ["B"]


def test_discount_multiplies_and_drops_unknown_profiles(spark):
    orders, profiles = _order_inputs(spark)
    disc = B.discounts(spark, [(0, "A", 0.9), (1, "B", 10.0), (2, "B", None)])
    got = {r.order_id: r.amount for r in apply_discount(attach_profile(orders, profiles), disc).collect()}
    assert got == {"o1": 90.0}


def test_payment_band_is_inclusive(spark):
    orders = B.orders(spark, [(0, 1000, "u", "o1", "u", ["x"], 1.0)])
    pays = B.payments(spark, [(i, 1000 + d, "o1", "PAID") for i, d in enumerate([-301, -300, 0, 300, 301])])
    got = sorted(r.pay_offset for r in match_payments(orders, pays).collect())
    assert got == [1, 2, 3]


def test_two_paid_payments_emit_the_order_twice(spark):
    orders = B.orders(spark, [(0, 1000, "u", "o1", "u", ["x"], 100.0)])
    profiles = B.profiles(spark, [(0, 0, "u", "A")])
    disc = B.discounts(spark, [(0, "A", 0.5)])
    pays = B.payments(spark, [(0, 1000, "o1", "PAID"), (1, 1010, "o1", "PAID"), (2, 1020, "o1", "paid")])
    rows = paid_order_rows(orders, profiles, disc, pays).collect()
    assert sorted(r.payment_offset for r in rows) == [0, 1]
    assert {r.amount for r in rows} == {50.0}


def test_expensive_threshold(spark):
    from keyline.plans.orders import EXPENSIVE

    df = B.orders(spark, [(0, 0, "u", "o1", "u", [], 999.99), (1, 0, "u", "o2", "u", [], 1000.0)])
    assert [r.order_id for r in df.filter(F.col("amount") >= EXPENSIVE).collect()] == ["o2"]
