"""Raw wire records: undecoded key and value bytes of several topics.

A record is ``(topic, partition_id, offset, ts, key, value)``.  A Kafka source
has the same columns, two of them under other names.  ``read_records`` and
``stream_records`` read them from Kafka or from files with Kafka's columns, as
the caller chooses, so that one job runs on both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.functions.wire import utf8_text
from keyline.sources.tables import RAW_RECORDS, table_path

RAW_RECORD_SCHEMA = RAW_RECORDS

# The columns of Spark's Kafka source that every record has.
KAFKA_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def read_raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored wire records with their fixed schema."""
    return spark.read.schema(RAW_RECORDS).parquet(table_path(base_dir, "raw_records"))


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the wire-record layout."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset"),
        F.col("timestamp").alias("ts"),
        F.col("key"),
        F.col("value"),
    )


def read_records(spark: SparkSession, format: str = "kafka", **options: str) -> DataFrame:
    """Wire records of a finished read; ``options`` are those of Spark's reader for ``format``."""
    reader = spark.read.format(format).options(**options)
    return from_kafka((reader if format == "kafka" else reader.schema(KAFKA_RECORDS)).load())


def stream_records(spark: SparkSession, format: str = "kafka", **options: str) -> DataFrame:
    """Wire records as a stream; ``options`` are those of Spark's reader for ``format``."""
    reader = spark.readStream.format(format).options(**options)
    return from_kafka((reader if format == "kafka" else reader.schema(KAFKA_RECORDS)).load())


def topic_records(records: DataFrame, topic: str | Column) -> DataFrame:
    """Records of exactly one topic (names compared exactly), with the value as text.

    ``value_text`` is the value decoded as UTF-8, or null when the value is
    null or not valid UTF-8.  Null keys and values are kept.
    """
    return records.filter(F.col("topic") == topic).select(
        "partition_id", "offset", "ts", "key", "value", utf8_text(F.col("value")).alias("value_text")
    )


def read_topic(spark: SparkSession, base_dir: str, topic: str = "social.messages") -> DataFrame:
    """Read one topic of stored wire records as a keyed stream."""
    return topic_records(read_raw_records(spark, base_dir), topic)
