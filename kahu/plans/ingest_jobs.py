"""Runnable validation jobs over a data folder of landed tables.

Line tables (``crash_csv_lines``, ``restaurant_csv_lines``) hold one row per
line of each landed CSV file; ``crash_messages`` and ``file_notices`` hold the
messages of the two streams, redeliveries included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kahu.operators import ingest as I
from kahu.plans.landed_lines import landed_lines
from kahu.sources.tables import read_table, replace_table, spread
from kahu.workspace import signature, workspace


def crash_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "crash_csv_lines"))


def parse_crash_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash CSV lines with exactly 42 fields whose 26 numbers all convert, typed."""
    return I.parse_crash_lines_strict(crash_lines(spark, data_dir))


def managed_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the managed table that a job makes of a data folder has its versions."""
    return workspace(spark, "tables", signature(data_dir.rstrip("/")), name)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crash line the strict check rejects, with reason and first failing column.

    The rejects are written to the quarantine table, replacing its contents.
    """
    rejects = I.crash_line_rejects(crash_lines(spark, data_dir))
    return spark.read.parquet(replace_table(rejects, managed_path(spark, data_dir, "crash_rejects")))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected crash lines and files per reason and failing column, most first."""
    return I.reject_summary(I.crash_line_rejects(crash_lines(spark, data_dir)))


def parse_crash_messages_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash records carried in messages, cleaned leniently, one row per record."""
    return I.parse_crash_messages_lenient(spread(read_table(spark, data_dir, "crash_messages")))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash messages that lost records (invalid UTF-8 or a short record), and how many."""
    return I.message_rejects(read_table(spark, data_dir, "crash_messages"))


def parse_restaurant_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant lines with exactly seven fields whose six numbers convert, typed."""
    return I.parse_restaurant_lines(spread(read_table(spark, data_dir, "restaurant_csv_lines")))


def extract_notice_paths_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of crash-file notifications; unusable payloads are dropped silently."""
    notices = I.topic_notices(read_table(spark, data_dir, "file_notices"), I.CRASH_TOPIC)
    return I.extract_paths_tolerant(notices)


def notice_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash-file notifications the tolerant rules drop, with the reason."""
    notices = I.topic_notices(read_table(spark, data_dir, "file_notices"), I.CRASH_TOPIC)
    return I.notice_rejects(notices)


def announced_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every file a usable crash-file notice names, once per notice."""
    notices = I.topic_notices(read_table(spark, data_dir, "file_notices"), I.CRASH_TOPIC)
    paths = I.extract_paths_tolerant(notices).select("message_id", F.col("gcs_path").alias("path"))
    return landed_lines(spark, data_dir, "crash_csv_lines").for_paths(paths)


def extract_notice_paths_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of restaurant-file notifications; an unreadable payload fails the query."""
    notices = I.topic_notices(read_table(spark, data_dir, "file_notices"), I.RESTAURANT_TOPIC)
    return I.extract_paths_strict(notices)
