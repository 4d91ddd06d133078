"""Compare a Spark DataFrame with the result of DuckDB SQL over the same tables.

Rows are compared as multisets after normalising values: timestamps to UTC
microseconds, arrays to tuples, floating point numbers to 9 significant
digits, binary to bytes.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = [
    "feed_messages",
    "text_lines",
    "user_orders",
    "payments",
    "profile_changes",
    "discount_rates",
    "raw_records",
    "wire_records",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, data_dir: str, max_show: int = 5) -> tuple[bool, str]:
    """Whether the DataFrame equals the SQL result (same columns, same rows as multisets)."""
    cols, expected = duckdb_rows(sql, data_dir)
    if list(df.columns) != list(cols):
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    got = normalise(df.collect())
    want = normalise(expected)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:max_show]
    missing = list((want - got).items())[:max_show]
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"only in spark: {extra}; only in sql: {missing}"
    )
