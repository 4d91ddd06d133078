"""Streaming word counts: an upserted count table and its update topic.

Words are counted by Spark's stateful streaming aggregation (state in the
checkpoint, partial aggregation before the shuffle).  In update mode each
micro-batch emits the words whose count changed, with the new running
count; the sink appends them to a changelog folder, idempotently per batch.
The changelog is the update topic, and its latest row per word is the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.plans.words import explode_words
from keyline.streaming.sinks import changelog_writer, latest_rows, read_batches, start

UPDATE_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: running count per word (emit with update mode)."""
    return explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_count(lines: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None):
    """Count words of a stream of text lines, appending each batch's changed counts."""
    return start(
        running_word_counts(lines), "word_count", checkpoint, changelog_writer(output_path), "update", trigger
    )


def read_word_count_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The current word-count table: latest count per word."""
    return latest_rows(read_batches(spark, output_path, UPDATE_SCHEMA), ["word"])


def read_word_count_updates(spark: SparkSession, output_path: str) -> DataFrame:
    """Every update published so far: ``word``, ``count``."""
    return read_batches(spark, output_path, UPDATE_SCHEMA).select("word", "count")
