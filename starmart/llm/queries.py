"""Corpus jobs over the tables of a data folder: documents, pages, labels and benchmark."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import checkpoint_root
from starmart.llm import contamination, conversations, fingerprints, licenses, middles, near_copies, packing, pages, private_data, quality, repeats, tokens, toxicity
from starmart.tables import read_table

#: Key of the surrogates where the environment sets none.
DEFAULT_KEY = "surrogates"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def surrogate_key() -> str:
    return os.environ.get("SURROGATE_KEY", DEFAULT_KEY)


def held_out():
    """Documents that training leaves out, one in four, to measure accuracy on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in 50-word passages of earlier documents, and a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_main_text(read_table(spark, data_dir, "pages")).select("*", F.length("text").cast("bigint").alias("n_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from labels of documents that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.fit(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    return quality.score_quality(documents, model).select("*", held_out().alias("held_out"), (F.col("score") >= 0.5).alias("keep"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"), size=2)


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in each document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from labels of documents that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"), "evidence")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, with their estimated likeness."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text decoded from them."""
    path = tokenizer_file()
    decoded = tokens.decode(tokens.encode(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and a digest of the items' ids."""
    found = contamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced by surrogates."""
    return private_data.replace_private_data(read_table(spark, data_dir, "documents"), surrogate_key())


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of documents rearranged for filling in the middle, and of the texts restored from them."""
    made = middles.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = middles.restored_text(F.col("text"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    encoded = tokens.encode(read_table(spark, data_dir, "documents"), tokenizer_file(), lexicon_words=0)
    return packing.pack_pieces(packing.cut_documents(encoded, 2048), 2048)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, after those of each hundred ids share some of their first turns."""
    folder = f"{checkpoint_root(spark)}/paths-{uuid.uuid4().hex}"
    conversations.conversation_paths(read_table(spark, data_dir, "conversations")).write.parquet(folder)
    return conversations.prefix_trie(conversations.share_beginnings(spark.read.parquet(folder)))
