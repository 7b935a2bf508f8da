"""Runnable streaming jobs over a data folder of landed tables.

Each job reads its landed tables as streams, processes everything available
with a fresh checkpoint and fresh output tables (one deployment's worth of
state), and returns the final contents of its output table. In a long-running
deployment the same library calls take stable table and checkpoint paths and a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kahu.operators import reports as R
from kahu.operators import star as S
from kahu.plans.landed_lines import landed_lines
from kahu.plans.landing_jobs import flags_path
from kahu.schemas import CRASH_COLUMN_NAMES, CRASH_SCHEMA, RESTAURANT_SCHEMA
from kahu.sources.tables import VersionedTable, read_table, table_path
from kahu.streaming import aggregates as A
from kahu.streaming import loaders as LD
from kahu.streaming.io import provision_table, read_batches, stream_table
from kahu.workspace import fresh_dir


NOTICE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name))


def dedup_notice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notification stream with every redelivery removed."""
    run = fresh_dir(spark, "dedup-notices")
    A.dedup_notices(_stream(spark, data_dir, "file_notices"), f"{run}/out", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/out", NOTICE_SCHEMA)


def notices_per_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct notifications per topic and ten-minute publish-time window."""
    run = fresh_dir(spark, "notice-windows")
    A.notices_per_window(_stream(spark, data_dir, "file_notices"), f"{run}/out", f"{run}/checkpoint")
    return VersionedTable(spark, f"{run}/out", A.NOTICE_WINDOW_SCHEMA).read()


def crash_records_per_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash messages, records delivered and empty messages per ten-minute window."""
    run = fresh_dir(spark, "record-windows")
    A.records_per_window(_stream(spark, data_dir, "crash_messages"), f"{run}/out", f"{run}/checkpoint")
    return VersionedTable(spark, f"{run}/out", A.RECORD_WINDOW_SCHEMA).read()


def stream_fatal_locations_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of fatal crash records per road from the message stream."""
    run = fresh_dir(spark, "fatal-running")
    A.fatal_locations_running(_stream(spark, data_dir, "crash_messages"), f"{run}/out", f"{run}/checkpoint")
    return VersionedTable(spark, f"{run}/out", A.FATAL_RUNNING_SCHEMA).read()


def _load_files(spark: SparkSession, data_dir: str, table: str, run: str) -> None:
    LD.load_crash_files(
        _stream(spark, data_dir, "file_notices"),
        landed_lines(spark, data_dir, "crash_csv_lines"),
        table=table,
        rejects=f"{run}/crash_rejects",
        dropped=f"{run}/notice_rejects",
        checkpoint=f"{run}/files",
    )


def load_crash_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash rows loaded from every file announced on the crash-file topic."""
    run = fresh_dir(spark, "crash-files")
    _load_files(spark, data_dir, f"{run}/crash_records", run)
    return read_batches(spark, f"{run}/crash_records", CRASH_SCHEMA)


def _load_messages(spark: SparkSession, data_dir: str, table: str, run: str) -> None:
    LD.load_crash_messages(
        spark, _stream(spark, data_dir, "crash_messages"), table=table, losses=f"{run}/message_losses", checkpoint=f"{run}/messages"
    )


def load_crash_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash rows from messages, appended to a crash table set up before the stream starts."""
    run = fresh_dir(spark, "crash-messages")
    provision_table(spark, CRASH_SCHEMA, f"{run}/crash_records")
    _load_messages(spark, data_dir, f"{run}/crash_records", run)
    return read_batches(spark, f"{run}/crash_records", CRASH_SCHEMA)


def load_all_crash_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One crash table that starts with the landed crash rows and takes in both feeds."""
    run = fresh_dir(spark, "all-feeds")
    table = f"{run}/crash_records"
    read_table(spark, data_dir, "crash_records").select(*CRASH_COLUMN_NAMES).write.parquet(table)
    _load_files(spark, data_dir, table, run)
    _load_messages(spark, data_dir, table, run)
    return read_batches(spark, table, CRASH_SCHEMA)


def load_restaurant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant rows loaded from every file announced on the restaurant topic."""
    run = fresh_dir(spark, "restaurant-files")
    LD.load_restaurant_files(
        _stream(spark, data_dir, "file_notices"),
        landed_lines(spark, data_dir, "restaurant_csv_lines"),
        table=f"{run}/restaurants",
        checkpoint=f"{run}/checkpoint",
    )
    return read_batches(spark, f"{run}/restaurants", RESTAURANT_SCHEMA)


def announce_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications for qualifying crash files not yet flagged as published."""
    run = fresh_dir(spark, "announce")
    LD.announce_new_files(
        spark, _stream(spark, data_dir, "landed_files"), f"{run}/outbox", flags_path(spark) or f"{run}/flags", f"{run}/checkpoint"
    )
    return read_batches(spark, f"{run}/outbox", LD.OUTBOX_SCHEMA)


def capture_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash message stream landed as a raw table, redeliveries included."""
    run = fresh_dir(spark, "message-capture")
    LD.capture_messages(_stream(spark, data_dir, "crash_messages"), f"{run}/raw", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/raw", LD.RAW_MESSAGE_SCHEMA)


def landed_files_to_fatal_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: announced crash files become crash rows, a star, and the top fatal roads."""
    crashes = load_crash_files(spark, data_dir)
    star = S.write_star(spark, crashes, fresh_dir(spark, "e2e-star"))
    return R.top_fatal_locations(star)


# ---- reference SQL (DuckDB, over a view per landed table) -------------------

DEDUP_NOTICE_STREAM_SQL = """
SELECT DISTINCT topic, message_id, publish_time, payload FROM file_notices
"""

CAPTURE_MESSAGE_STREAM_SQL = """
SELECT message_id, publish_time, payload FROM crash_messages
"""

NOTICES_PER_TEN_MINUTES_SQL = """
WITH m AS (SELECT DISTINCT topic, message_id, publish_time FROM file_notices),
w AS (SELECT topic, to_timestamp(floor(epoch(publish_time) / 600) * 600) AS window_start FROM m)
SELECT topic, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS messages
FROM w GROUP BY topic, window_start
"""
