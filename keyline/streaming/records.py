"""Streaming decode of raw wire records into typed tables and rejects.

The decoder is stateless, so the job is the batch decoder on a stream into
Spark's file sink, partitioned by output table.  The file sink records each
micro-batch's files in its metadata log together with the checkpoint, so a
restart neither loses nor repeats records, and a malformed record is just a
row in ``table=rejects``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyline.plans.records import DECODED_COLUMNS, decode_records, output_table
from keyline.streaming.sinks import start


def start_decode(records: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None):
    """Decode a stream of raw records into ``<output>/table=<name>`` folders."""
    decoded = decode_records(records)
    decoded = decoded.withColumn("table", output_table(decoded))
    return start(decoded, "decode_records", checkpoint, trigger=trigger, sink_path=output_path, partition_by=["table"])


def read_decoded(spark: SparkSession, output_path: str) -> DataFrame:
    """Every decoded row written so far, with the decoder's columns."""
    return spark.read.parquet(output_path).select(*DECODED_COLUMNS)
