"""Readers with fixed schemas for tables, topics and streams."""

from keyline.sources.tables import SCHEMAS, read_table, read_table_stream, table_path
from keyline.sources.topics import RAW_RECORD_SCHEMA, read_raw_records, read_topic

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_table_stream",
    "table_path",
    "RAW_RECORD_SCHEMA",
    "read_raw_records",
]
