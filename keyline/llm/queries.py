"""The operators over whole tables in one folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import (
    decontaminate,
    filter_audit,
    jaccard_join,
    page_text,
    repeated_text,
    sentencepiece,
    token_files,
    toxicity,
    url_filter,
    vector_search,
)
from keyline.session import work_path

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word shingles overlap by 80 % or more."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    text = page_text.main_text(_table(spark, data_dir, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, to measure scores on it."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with a model trained on three quarters of them."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.train(documents.where(~held_out()), _table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address and the addresses it is known under."""
    pages = _table(spark, data_dir, "pages")
    return url_filter.judge(pages, url_filter.page_links(pages), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 400 bytes that occur twice, and describe what is left of every document."""
    cut = repeated_text.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items inside documents, with up to a fifth of their words edited."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def tokenizer_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a SentencePiece model and check that it decodes again."""
    return sentencepiece.tokenize(_table(spark, data_dir, "documents"), sentencepiece.read_model(tokenizer_file()))


def token_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files, and describe what the files hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = work_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer)
    documents = token_files.read_documents(spark, path)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone and in every order."""
    failures = filter_audit.filter_failures(_table(spark, data_dir, "documents"))
    return filter_audit.audit_orders(filter_audit.survivors(failures, _table(spark, data_dir, "labels")))
