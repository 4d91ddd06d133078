"""Fixed schemas of the seven topics and readers for them.

Each topic is stored as a table of the records a consumer has read: the
record key and the decoded value fields, plus ``offset`` (arrival position,
higher is later) and ``ts`` (record time).  Schemas are fixed, never
inferred: a reader that drifts with the data would silently change results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_MESSAGES = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("from_user", T.LongType()),
        T.StructField("to_user", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

USER_ORDERS = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("products", T.ArrayType(T.StringType())),
        T.StructField("amount", T.DoubleType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

PROFILE_CHANGES = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("profile", T.StringType()),
    ]
)

DISCOUNT_RATES = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("factor", T.DoubleType()),
    ]
)

RAW_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Records of topics with many partitions that refer to each other.
WIRE_RECORDS = T.StructType(
    [T.StructField("partition_id", T.LongType()) if f.name == "partition_id" else f for f in RAW_RECORDS.fields]
)

SCHEMAS: dict[str, T.StructType] = {
    "feed_messages": FEED_MESSAGES,
    "text_lines": TEXT_LINES,
    "user_orders": USER_ORDERS,
    "payments": PAYMENTS,
    "profile_changes": PROFILE_CHANGES,
    "discount_rates": DISCOUNT_RATES,
    "raw_records": RAW_RECORDS,
    "wire_records": WIRE_RECORDS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read topic table ``name`` from ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files of topic ``name`` as a stream.

    New files are picked up in modification-time order; each micro-batch
    takes at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
