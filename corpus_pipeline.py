"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before has kept, is written as
Parquet and read again, so that a lost machine costs one stage at most.  All
stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import decontaminate, jaccard_join, repeated_text, sentencepiece, toxicity
from keyline.llm.queries import TOXIC_FROM, tokenizer_file
from keyline.llm.tables import split_by, stored, use_small_batches, without

# Bytes of a passage that is cut when it occurs again: some fifty words, even short ones.
PASSAGE_BYTES = 256


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    use_small_batches(spark)
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, "doc_id", toxicity.score(docs, model).where(F.col("score") >= TOXIC_FROM).select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    use_small_batches(spark)
    groups = jaccard_join.near_duplicates(docs)
    return without(docs, "doc_id", groups.where("doc_id != component_id").select("doc_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of about fifty words and more that occur more than once out of the texts."""
    use_small_batches(spark)
    cut = repeated_text.remove_repeats(docs, length=PASSAGE_BYTES, as_text=True).where("n_removed > 0")
    cut = stored(cut.select("doc_id", F.col("kept").alias("new_text_of_doc")), "cut-texts")
    touched, clean = split_by(docs, "doc_id", cut.select("doc_id"))
    text = F.coalesce("new_text_of_doc", "text")
    changed = touched.join(cut, "doc_id", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        length = F.when(F.col("new_text_of_doc").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return clean.unionByName(changed.select(docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    use_small_batches(spark)
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, "doc_id", leaks.select("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    use_small_batches(spark)
    return sentencepiece.tokenize(docs, sentencepiece.read_model(tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
