"""Small hand-built inputs for tests: messages, orders, profiles, payments."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from keyline.sources.tables import SCHEMAS

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def messages(spark, rows):
    """rows: (offset, seq, kind, from_user, to_user); ts grows with offset."""
    data = [(o, s, k, f, t, at(o)) for (o, s, k, f, t) in rows]
    return spark.createDataFrame(data, SCHEMAS["feed_messages"])


def lines(spark, texts):
    data = [(i, at(i), "", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, SCHEMAS["text_lines"])


def orders(spark, rows):
    """rows: (offset, seconds, key, order_id, user_id, products, amount)."""
    data = [(o, at(s), k, oid, u, p, a) for (o, s, k, oid, u, p, a) in rows]
    return spark.createDataFrame(data, SCHEMAS["user_orders"])


def profiles(spark, rows):
    """rows: (offset, seconds, key, profile)."""
    data = [(o, at(s), k, p) for (o, s, k, p) in rows]
    return spark.createDataFrame(data, SCHEMAS["profile_changes"])


def discounts(spark, rows):
    """rows: (offset, key, factor); a None factor is a tombstone."""
    data = [(o, at(0), k, None if f is None else k, f) for (o, k, f) in rows]
    return spark.createDataFrame(data, SCHEMAS["discount_rates"])


def payments(spark, rows):
    """rows: (offset, seconds, key, status)."""
    data = [(o, at(s), k, k, st) for (o, s, k, st) in rows]
    return spark.createDataFrame(data, SCHEMAS["payments"])
