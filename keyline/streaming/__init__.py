"""Structured Streaming versions of the jobs.

Each ``start_*`` function takes streaming DataFrames (from
``keyline.sources.read_table_stream`` or a Kafka source), an output folder
and a checkpoint folder, and returns the running ``StreamingQuery``.  Each
``read_*`` function reads what a query has written so far.

Exactly-once output across failures and restarts comes from two pieces:
Spark's checkpoint (source progress and operator state) and sinks that are
idempotent per micro-batch.  A ``foreachBatch`` sink writes batch ``N`` to
its own folder ``batch_id=N`` with overwrite, so a batch replayed after a
crash replaces its earlier attempt instead of adding to it.
"""
