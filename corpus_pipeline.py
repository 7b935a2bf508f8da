"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. All but the last return
documents with the columns they came with.

Documents that are null, empty or without letters go in the first stage, unless no document
has a language label; then all pass it. Of rows that repeat an id one stays from the third
stage on. An empty table gives an empty result. Extra columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kahu.llm.decontamination import drop_contaminated
from kahu.llm.language_id import keep_identified
from kahu.llm.line_dedup import keep_first_passages
from kahu.llm.near_dedup import keep_one_of_each
from kahu.llm.packing import pack
from kahu.llm.texts import staged
from kahu.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return keep_identified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages."""
    return keep_first_passages(docs)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences."""
    return pack(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", deduplicate_lines),
    ("near-duplicate removal", deduplicate_documents),
    ("benchmark decontamination", decontaminate),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
