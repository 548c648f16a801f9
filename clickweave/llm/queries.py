"""The corpus operators applied to whole tables, with production settings.

Each function takes a Spark session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.llm.decontamination import find_leaks
from clickweave.llm.jaccard_join import near_duplicate_documents
from clickweave.llm.lexical_search import best_documents
from clickweave.llm.personal_data import personal_data_report
from clickweave.llm.repeated_bytes import repeat_removal_report
from clickweave.llm.secret_scan import secret_report
from clickweave.llm.sequence_packing import default_tokenizer, pack_documents
from clickweave.llm.shared_passages import shared_passages
from clickweave.llm.token_counts import default_tokenizer as byte_tokenizer
from clickweave.llm.token_counts import token_report
from clickweave.llm.toxicity import toxicity_report
from clickweave.llm.vector_join import near_duplicate_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secrets_by_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, told apart by how many owners hold them."""
    return secret_report(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 4096-token training sequences."""
    return pack_documents(_table(spark, folder, "documents"), default_tokenizer())


def documents_sharing_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets agree to 90 % or more."""
    docs = _table(spark, folder, "documents")
    return near_duplicate_documents(docs, words=3, threshold=(90, 100)).drop("text_hash", "leads")


def personal_data_by_context(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, found by patterns and by learned contexts."""
    return personal_data_report(_table(spark, folder, "documents"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur more than once."""
    return repeat_removal_report(_table(spark, folder, "documents"))


def vectors_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with the matching passages."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def passages_in_common(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share passages of 50 words or more."""
    return shared_passages(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many byte-level BPE tokens each document has, and whether they exceed a window of 1024."""
    return token_report(_table(spark, folder, "documents"), byte_tokenizer())


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
