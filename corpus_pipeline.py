"""Prepare a text corpus for training: drop, clean and encode documents, stage by stage.

`run(spark, data_dir)` applies STAGES to the documents table. Each stage's result is
written to the shared checkpoint folder and read back, so a lost machine costs one
stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import checkpoint_root
from starmart.llm import contamination, near_copies, private_data, tokens, toxicity
from starmart.llm.queries import held_out, surrogate_key, tokenizer_file
from starmart.tables import read_table

#: Toxicity score from which a document is dropped.
TOXIC = 0.3


def _keep(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents without those whose doc_id is in `dropped`; rows with a null doc_id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that read like ones labelled toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return _keep(docs, toxicity.score_toxicity(docs, model).where(F.col("score") >= TOXIC))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least doc_id."""
    return _keep(docs, near_copies.near_copies(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that hold passages of benchmark items."""
    return _keep(docs, contamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark")).where("n_hit > 0"))


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets; n_chars follows the new text."""
    return private_data.replace_private_data(docs, surrogate_key(), keep=True).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian 32-bit integers, and their number; they decode to the document's text."""
    checked = tokens.encode_and_decode(docs, tokenizer_file())
    return checked.select("doc_id", "ids", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("private data", replace_private_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder; returns the encoded documents."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
