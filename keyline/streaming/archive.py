"""Archive of topics by day: every record as it came, kept after its topic has dropped it.

The archive is a folder ``topic=<name>/day=<date>`` of Parquet files, the day
being the UTC day of the record's own time.  Spark's file sink lists the files
of each micro-batch in its log together with the checkpoint, so a restart
neither loses nor repeats records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.functions.time import utc_day
from keyline.sinks import write_records
from keyline.sources.tables import WIRE_RECORDS
from keyline.streaming.sinks import start

ARCHIVED = T.StructType([*WIRE_RECORDS.fields, T.StructField("day", T.DateType())])


def start_archive(records: DataFrame, archive: str, checkpoint: str, trigger: dict | None = None):
    """Archive a stream of wire records, however late they arrive."""
    dated = records.select(*WIRE_RECORDS.fieldNames()).withColumn("day", utc_day("ts"))
    return start(dated, "archive_topics", checkpoint, trigger=trigger, sink_path=archive, partition_by=["topic", "day"])


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived records, with their ``day``."""
    return spark.read.schema(ARCHIVED).parquet(archive)


def archive_index(archived: DataFrame) -> DataFrame:
    """What the archive holds, per topic, partition and day: counts, offsets and bytes."""
    size = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("key", "value"))
    return archived.groupBy("topic", "partition_id", "day").agg(
        F.count("*").alias("record_count"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum(size).cast("long").alias("byte_count"),
    )


def replay_topic(spark: SparkSession, archive: str, topic: str, since: datetime, format: str = "parquet", **options: str) -> None:
    """Write a topic's archived records from a time on to an output topic, in offset order per partition.

    Only the days from ``since`` on are read.
    """
    moment = F.lit(since).cast("timestamp")
    records = read_archive(spark, archive).filter((F.col("topic") == topic) & (F.col("day") >= utc_day(moment)) & (F.col("ts") >= moment))
    order = ["partition_id", "offset"]
    write_records(records.repartitionByRange(*order).sortWithinPartitions(*order), format, **options)
