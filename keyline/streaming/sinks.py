"""Idempotent per-micro-batch sinks.

An upserted table is kept as its changelog: every micro-batch appends the
rows of the keys it changed to ``<path>/batch_id=<N>``; reading the table
takes, per key, the row of the greatest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch to a changelog folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written to ``path`` with their ``batch_id`` (only batches ``< before`` if given).

    A folder that does not exist yet reads as empty.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise
    return df if before is None else df.filter(F.col(BATCH) < before)


def latest_rows(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the greatest batch (the current table)."""
    cols = [c for c in changelog.columns if c != BATCH]
    picked = changelog.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_row"))
    return picked.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def start(
    df: DataFrame,
    name: str,
    checkpoint: str,
    batch_function: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    trigger: dict | None = None,
    sink_path: str | None = None,
    partition_by: Sequence[str] = (),
):
    """Start a streaming query with a checkpoint, either into ``batch_function`` or a file sink.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default:
    ``availableNow``, which processes what is there and stops).
    """
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if batch_function is not None:

        def run(batch: DataFrame, batch_id: int) -> None:
            # Batch functions use the batch several times; the source is read once.
            batch.persist()
            try:
                batch_function(batch, batch_id)
            finally:
                batch.unpersist()

        return writer.foreachBatch(run).start()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.format("parquet").start(sink_path)
