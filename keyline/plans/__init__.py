"""Batch jobs of the three domains: word counting, orders and the social feed.

Each public job takes a SparkSession and the folder holding the topic tables
(``<name>.parquet``), reads what it needs with fixed schemas and returns a
DataFrame.  Jobs whose purpose is to produce a table or topic also write it,
to ``output_dir`` or, by default, a fresh folder under the session's
checkpoint directory, and return what they wrote.
"""
