"""Every batch query equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from keyline.plans import feed, orders, words
from keyline.plans.oracles import ORACLES
from oracle_compare import compare

JOBS = {
    "word_count": words.word_count,
    "word_count_changelog": words.word_count_changelog,
    "top_words": words.top_words,
    "products_per_user": orders.products_per_user,
    "products_by_first_letter": orders.products_by_first_letter,
    "products_per_user_10s": orders.products_per_user_10s,
    "windowed_counts_with_grace": orders.windowed_counts_with_grace,
    "expensive_orders": orders.expensive_orders,
    "order_product_lists": orders.order_product_lists,
    "purchased_products": orders.purchased_products,
    "paid_payments": orders.paid_payments,
    "orders_by_order_id": orders.orders_by_order_id,
    "product_count_changelog": orders.product_count_changelog,
    "products_bought_together": orders.products_bought_together,
    "latest_profiles": orders.latest_profiles,
    "discount_table": orders.discount_table,
    "compact_changelog": orders.compact_changelog,
    "merge_profile_updates": orders.merge_profile_updates,
    "orders_with_profile": orders.orders_with_profile,
    "discounted_orders": orders.discounted_orders,
    "order_payment_matches": orders.order_payment_matches,
    "paid_orders": orders.paid_orders,
    "unpaid_orders": orders.unpaid_orders,
    "double_paid_orders": orders.double_paid_orders,
    "order_drop_audit": orders.order_drop_audit,
    "late_arrivals": orders.late_arrivals,
    "follow_unfollow_events": feed.follow_unfollow_events,
    "messages_by_sender": feed.messages_by_sender,
    "follower_table": feed.follower_table,
    "follower_table_compaction": feed.follower_table_compaction,
    "followers_as_of": feed.followers_as_of,
    "follower_count_changelog": feed.follower_count_changelog,
    "deliver_feed": feed.deliver_feed,
    "inbox_sizes": feed.inbox_sizes,
    "update_reach": feed.update_reach,
    "messages_with_followers": feed.messages_with_followers,
    "resequence_messages": feed.resequence_messages,
    "pending_messages": feed.pending_messages,
    "sequence_audit": feed.sequence_audit,
    "sequence_gaps": feed.sequence_gaps,
    "ordered_follower_table": feed.ordered_follower_table,
    "ordered_feed_delivery": feed.ordered_feed_delivery,
    "route_messages": feed.route_messages,
}



def test_every_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    ok, message = compare(JOBS[name](spark, sf001), ORACLES[name], sf001)
    assert ok, message


@pytest.mark.parametrize("name", ["deliver_feed", "sequence_audit", "orders_with_profile", "word_count_changelog", "paid_orders"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    ok, message = compare(JOBS[name](spark, odd), ORACLES[name], odd)
    assert ok, message
