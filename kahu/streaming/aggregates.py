"""Streaming de-duplication and streaming aggregates over the two message streams.

Aggregates keep their state in the stream checkpoint, so a restart continues
the counts without double counting; each trigger writes the current totals as a
new version of the result table, which is idempotent on replay. Late messages
count in the window of their own publish time, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kahu.operators import ingest as I
from kahu.sources.tables import VersionedTable
from kahu.streaming.io import BatchSink, run_available
from kahu.streaming.loaders import dedup_stream

TEN_MINUTES = "10 minutes"

NOTICE_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("messages", T.LongType()),
    ]
)
RECORD_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("empty_messages", T.LongType()),
    ]
)
FATAL_RUNNING_SCHEMA = T.StructType(
    [T.StructField("crashlocation1", T.StringType()), T.StructField("fatal_crashes", T.LongType())]
)


def dedup_notices(notices: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Each distinct (topic, message_id) once in ``out``, whenever redeliveries arrive."""
    fresh = dedup_stream(notices, ["topic", "message_id"]).select("topic", "message_id", "publish_time", "payload")
    sink = BatchSink(notices.sparkSession, checkpoint)
    return run_available(fresh.writeStream.foreachBatch(lambda df, bid: sink.append(df, out, bid)), checkpoint, every)


def _replace(spark: SparkSession, out: str, schema: T.StructType):
    table = VersionedTable(spark, out, schema)
    return lambda df, batch_id: table.replace(df)


def notices_per_window(notices: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Messages per topic and ten-minute publish-time window (epoch-aligned, UTC)."""
    fresh = dedup_stream(notices, ["topic", "message_id"])
    counts = fresh.groupBy(F.window("publish_time", TEN_MINUTES).alias("w"), "topic").agg(
        F.count(F.lit(1)).alias("messages")
    )
    result = counts.select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"
    )
    return run_available(result.writeStream.outputMode("complete").foreachBatch(_replace(notices.sparkSession, out, NOTICE_WINDOW_SCHEMA)), checkpoint, every)


def records_per_window(messages: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Crash messages, delivered records and empty messages per ten-minute window."""
    fresh = dedup_stream(messages, ["message_id"])
    split = I.split_messages(fresh, keep=("message_id", "publish_time"))
    usable = F.when(F.col("_cut") > 0, F.slice("_records", 1, F.col("_cut") - 1)).otherwise(F.col("_records"))
    yielded = F.size(F.filter(usable, lambda f: ~F.coalesce(F.lower(F.get(f, 0)) == I.HEADER_FIRST_FIELD, F.lit(False))))
    per_message = split.select("publish_time", yielded.alias("_records_out"))
    counts = per_message.groupBy(F.window("publish_time", TEN_MINUTES).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_records_out").cast("bigint").alias("records"),
        F.count(F.when(F.col("_records_out") == 0, F.lit(1))).alias("empty_messages"),
    )
    result = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "records", "empty_messages"
    )
    return run_available(result.writeStream.outputMode("complete").foreachBatch(_replace(messages.sparkSession, out, RECORD_WINDOW_SCHEMA)), checkpoint, every)


def fatal_locations_running(messages: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Running count of fatal crash records per road, from crash messages."""
    fresh = dedup_stream(messages, ["message_id"])
    records = I.message_records(I.split_messages(fresh))
    fatal = records.filter((F.col("fatalcount") > 0) & F.col("crashlocation1").isNotNull())
    counts = fatal.groupBy("crashlocation1").agg(F.count(F.lit(1)).alias("fatal_crashes"))
    return run_available(counts.writeStream.outputMode("complete").foreachBatch(_replace(messages.sparkSession, out, FATAL_RUNNING_SCHEMA)), checkpoint, every)
