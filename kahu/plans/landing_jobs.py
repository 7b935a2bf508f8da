"""Runnable jobs over the landing-folder listing and the notification topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kahu.operators import ingest as I
from kahu.operators import landing as L
from kahu.plans.ingest_jobs import managed_path
from kahu.schemas import CRASH_COLUMN_NAMES
from kahu.sources.tables import read_table, replace_table, spread
from kahu.streaming.io import read_batches


#: Names the table of flags that announcers write and all listing jobs see; without it each run has its own.
FLAGS_SETTING = "spark.kahu.landing.flags"


def flags_path(spark: SparkSession) -> str | None:
    return spark.conf.get(FLAGS_SETTING, None)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder listing, with the files flagged that were announced since it was taken."""
    listing, flags = read_table(spark, data_dir, "landed_files"), flags_path(spark)
    return L.with_flags(listing, read_batches(spark, flags, L.FLAG_SCHEMA)) if flags else listing


def discover_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash-bucket objects named 'data_*.csv' (whole name, case-sensitive), any flag."""
    return L.discover(landed_files(spark, data_dir))


def file_notice_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON notification bytes of every listed object."""
    return L.payloads(landed_files(spark, data_dir))


def _crash_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    notices = I.topic_notices(read_table(spark, data_dir, "file_notices"), I.CRASH_TOPIC)
    return I.extract_paths_tolerant(notices)


def notice_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once on the notice or crash-record streams."""
    return L.redeliveries(read_table(spark, data_dir, "file_notices"), read_table(spark, data_dir, "crash_messages"))


def announce_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying files announced but not flagged, or flagged but never announced."""
    return L.flag_mismatches(landed_files(spark, data_dir), _crash_paths(spark, data_dir))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash-bucket object: qualifies, notices, and lines kept and rejected."""
    judged = I.judge_lines(spread(read_table(spark, data_dir, "crash_csv_lines")))
    return L.load_audit(landed_files(spark, data_dir), _crash_paths(spark, data_dir), judged)


def backfill_crash_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every qualifying landed crash file into the crash table, without notices.

    The table is replaced in one write, so a rerun over the same folder gives
    the same table.
    """
    files = L.discover(landed_files(spark, data_dir)).select(F.col("gcs_path").alias("path"))
    lines = read_table(spark, data_dir, "crash_csv_lines").join(files, "path", "left_semi")
    kept = I.parse_crash_lines_strict(spread(lines))
    table = replace_table(kept, managed_path(spark, data_dir, "crash_backfill"))
    return spark.read.parquet(table).select("path", "line_no", *CRASH_COLUMN_NAMES)


# ---- reference SQL (DuckDB, over a view per landed table) -------------------

DISCOVER_LANDED_CSV_SQL = """
SELECT 'gs://' || bucket || '/' || name AS gcs_path, name, published, updated, size_bytes
FROM landed_files
WHERE bucket = 'crash-landing-zone' AND starts_with(name, 'data_') AND ends_with(name, '.csv')
"""

NOTICE_REDELIVERIES_SQL = """
SELECT topic, message_id, count(*) AS deliveries, min(publish_time) AS first_publish_time
FROM (SELECT topic, message_id, publish_time FROM file_notices
      UNION ALL SELECT 'crash-records', message_id, publish_time FROM crash_messages)
GROUP BY 1, 2 HAVING count(*) > 1
"""


def announcement_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per qualifying crash file: write time, first notice time, notices and the wait in seconds."""
    return L.announcement_latency(landed_files(spark, data_dir), _crash_paths(spark, data_dir))


def reuploaded_crash_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed crash files whose content duplicates another file's, with the group's first path."""
    return L.identical_files(read_table(spark, data_dir, "crash_csv_lines"))
