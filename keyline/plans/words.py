"""Word counting over lines of text.

Lines are split into lower-case words with the tokeniser of
``keyline.functions.text``; words are then counted.  Counting is an explode
followed by a partial (map-side) aggregate, so a word that makes up a large
share of the text is pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.text import words
from keyline.operators.scans import DEFAULT_WIDTH, running_sum
from keyline.session import work_path
from keyline.sinks import write_keyed_table
from keyline.sources.tables import read_table


def explode_words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``*keep``, ``position`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(words(F.col("text"))).alias("position", "word"))


def count_words(lines: DataFrame) -> DataFrame:
    """``word``, ``count``: occurrences of every distinct word, the empty word included."""
    return explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_changelog(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The running count of a word after each of its occurrences.

    Columns ``offset``, ``position``, ``word``, ``count``; occurrences are
    ordered by line offset, then position in the line.
    """
    occ = explode_words(lines, ("offset",)).withColumn("_one", F.lit(1))
    return running_sum(occ, ["word"], ["offset", "position"], "_one", "count", width).select(
        "offset", F.col("position").cast("int").alias("position"), "word", "count"
    )


def rank_top(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words: ``rank``, ``word``, ``count``.

    Ties are broken by word in code point order.  ``orderBy().limit()`` runs
    as a per-partition top-n followed by a merge of ``n`` rows per task.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def heavy_hitters(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences, with their counts.

    The lines are read once: the per-word counts come from one partial
    aggregate and the total is the sum of those counts, computed from the
    same shuffle output.  Counts are exact, so every qualifying word is
    listed and none below the threshold.
    """
    counts = count_words(lines)
    total = counts.agg(F.sum("count").alias("n"))
    out = counts.filter(F.col("count") >= F.lit(share) * total.scalar()).select(
        "word", F.col("count").cast("double").alias("estimated_count")
    )
    return out


def distinct_word_estimate(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row: ``distinct_words`` (HLL sketch estimate) and exact ``total_words``.

    The sketch skips empty strings, so words get a prefix.  At ``lg_config_k = 16`` the sketch's standard error is about 0.4 %.
    """
    occ = explode_words(lines)
    return occ.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "word"), lg_config_k)).cast("double").alias("distinct_words"),
        F.count(F.lit(1)).alias("total_words"),
    )


# Jobs over the stored topic tables ------------------------------------------


def word_count(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count every word of ``text_lines`` and write the counts as a table keyed by word."""
    counts = count_words(read_table(spark, data_dir, "text_lines"))
    path = output_dir or work_path(spark, "word_count")
    write_keyed_table(counts, path, ["word"])
    return spark.read.parquet(path)


def word_count_by_producer(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count every producer's words; lines without a record key form one group of their own."""
    words_of = explode_words(read_table(spark, data_dir, "text_lines"), ("key",)).withColumnRenamed("key", "producer")
    counts = words_of.groupBy("producer", "word").agg(F.count(F.lit(1)).alias("count"))
    path = output_dir or work_path(spark, "word_count_by_producer")
    write_keyed_table(counts, path, ["producer", "word"])
    return spark.read.parquet(path)


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog of the word-count table: a word's running count after each occurrence."""
    return word_changelog(read_table(spark, data_dir, "text_lines"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent words of ``text_lines``."""
    return rank_top(count_words(read_table(spark, data_dir, "text_lines")), 100)


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that make up at least one in a thousand of all words."""
    return heavy_hitters(read_table(spark, data_dir, "text_lines"), 0.001)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words with the exact number of words."""
    return distinct_word_estimate(read_table(spark, data_dir, "text_lines"))
