"""Approximate answers stay within their promised error of the exact ones."""

from pyspark.sql import functions as F

from keyline.plans import orders, words


def test_distinct_words_within_two_percent(spark, sf001):
    est = words.approx_distinct_words(spark, sf001).first()
    exact = words.count_words(words.read_table(spark, sf001, "text_lines"))
    n_distinct = exact.count()
    assert abs(est.distinct_words - n_distinct) <= 0.02 * n_distinct
    assert est.total_words == exact.agg(F.sum("count")).first()[0]


def test_heavy_hitters_threshold(spark, sf001):
    exact = words.count_words(words.read_table(spark, sf001, "text_lines"))
    total = exact.agg(F.sum("count")).first()[0]
    counts = {r.word: r["count"] for r in exact.collect()}
    listed = {r.word: r.estimated_count for r in words.heavy_hitter_words(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in listed
        if c < 0.0005 * total:
            assert w not in listed
    for w, c in listed.items():
        assert abs(c - counts[w]) <= 0.01 * counts[w]


def test_distinct_buyers_within_five_percent(spark, sf001):
    df = orders.read_table(spark, sf001, "user_orders")
    exact = df.select("user_id", F.explode("products").alias("product")).groupBy("product").agg(
        F.countDistinct("user_id").alias("n")
    )
    est = orders.distinct_buyers(df)
    bad = exact.join(est, "product").filter(F.abs(F.col("buyers") - F.col("n")) > 0.05 * F.col("n")).count()
    assert bad == 0
    assert est.count() == exact.count()
