"""Changelog tables: latest value per key, compaction and upsert merges.

A changelog is a stream of ``(key, value)`` updates in arrival order, where a
null value (a tombstone) deletes the key.  Reading it as a table keeps, per
key, the update with the greatest offset and drops keys whose last update is
a tombstone.  ``max_by`` is a partial aggregate, so a key with very many
updates is reduced map-side before the shuffle and never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(changelog: DataFrame, key: str = "key", order: Sequence[str] = ("offset",)) -> DataFrame:
    """The last update of every key, tombstones included (a compacted log).

    Keys are compared exactly; a null key is a key of its own.  The row is
    returned unchanged.
    """
    cols = changelog.columns
    picked = changelog.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    return picked.select(*[F.col("_last").getField(c).alias(c) for c in cols])


def latest_table(
    changelog: DataFrame,
    key: str = "key",
    value: str = "profile",
    order: Sequence[str] = ("offset",),
) -> DataFrame:
    """Read a changelog as a table: one row per live key, tombstoned keys left out.

    A tombstone is an update whose ``value`` column is null.  Updates with a
    null key cannot be looked up and are ignored.
    """
    return last_per_key(changelog.filter(F.col(key).isNotNull()), key, order).filter(F.col(value).isNotNull())


def merge_updates(
    table: DataFrame,
    updates: DataFrame,
    key: str = "key",
    value: str = "profile",
    order: Sequence[str] = ("offset",),
) -> DataFrame:
    """Upsert a batch of changelog updates into a table.

    Per key the update with the greatest ``order`` decides: a value inserts
    or replaces the row, a tombstone deletes it, and keys without an update
    stay as they are.  Applying the same batch twice gives the same table.
    """
    last = last_per_key(updates.filter(F.col(key).isNotNull()), key, order)
    kept = table.join(last.select(key), key, "left_anti")
    return kept.unionByName(last.filter(F.col(value).isNotNull()).select(*table.columns))
