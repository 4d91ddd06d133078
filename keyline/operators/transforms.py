"""Stateless record transforms: filters, projections, explodes, re-keying, routing.

These are single Spark operators; keeping them here gives each its name and
contract and a place for the edge cases (exact string comparison, empty
lists, null keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_kinds(df: DataFrame, kinds: Sequence[str], kind_col: str = "kind") -> DataFrame:
    """Keep rows whose kind is exactly one of ``kinds``; null kinds are dropped."""
    return df.filter(F.col(kind_col).isin(list(kinds)))


def explode_list(df: DataFrame, list_col: str, item: str, keep: Sequence[str]) -> DataFrame:
    """One row per list element with its 0-based ``position``; empty lists give none."""
    return df.select(*keep, F.posexplode(list_col).alias("position", item))


def route(df: DataFrame, branches: Sequence[tuple[str, Column]], default: str = "default") -> DataFrame:
    """Add ``branch``: the name of the first branch whose predicate holds, else ``default``.

    A null predicate counts as false, so every row lands in exactly one
    branch.
    """
    expr = None
    for name, predicate in branches:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("branch", expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def merge_streams(*frames: DataFrame) -> DataFrame:
    """Union of streams by column name; duplicates are kept."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out
