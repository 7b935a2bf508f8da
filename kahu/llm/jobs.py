"""The corpus operators over a folder of tables: each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kahu.llm.class_model import score_texts
from kahu.llm.decontamination import contamination
from kahu.llm.embedding_dedup import near_duplicate_vectors
from kahu.llm.language_id import identify
from kahu.llm.line_dedup import dedup_lines
from kahu.llm.near_dedup import near_duplicate_groups
from kahu.llm.packing import pack
from kahu.llm.personal_data import find_personal_data
from kahu.llm.secret_scan import find_secrets
from kahu.llm.token_alignment import align_tokens
from kahu.llm.token_counts import count_tokens
from kahu.llm.toxicity import score_toxicity
from kahu.llm.whitening import whiten
from kahu.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the words and items of benchmark passages in them."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by cosine similarity."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences."""
    return pack(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in documents, also encoded ones."""
    return find_secrets(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in documents."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones."""
    return identify(read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of documents under a class-based language model of the corpus."""
    return score_texts(read_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by shared word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    return align_tokens(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from the labelled ones."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as uncorrelated components of variance one.

    Deviations too large for 64 bits, from some ten million vectors on, are null.
    """
    return whiten(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("bigint"))
