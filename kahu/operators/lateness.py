"""How far messages arrive behind newer ones, to choose how long a stream should wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kahu.operators.running import running

MINUTE = 60_000_000


def late_message_lag(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Late messages per whole minute of delay, and those that waiting so long would still miss.

    A message counts once, at its first delivery; it is late by the time that the newest
    message received strictly before it was published later. Columns: delay_minutes,
    late_messages, still_late (a greater delay), still_late_share (of all messages).
    """
    first = deliveries.groupBy("message_id").agg(F.min("received_time").alias("received_time"))
    published = messages.groupBy("message_id").agg(F.min("publish_time").alias("publish_time"))
    counted = published.join(first, "message_id").select(
        F.unix_micros("publish_time").alias("published"), F.unix_micros("received_time").alias("received")
    )
    newest = running(counted, [], "received", F.floor(F.col("received") / MINUTE), {"newest": ("max", F.col("published"))})
    lag = F.col("newest") - F.col("published")
    delay = F.when(lag > 0, F.floor((lag + MINUTE - 1) / MINUTE))
    # At most one row per minute of the longest delay.
    per_delay = newest.groupBy(delay.alias("delay_minutes")).agg(F.count(F.lit(1)).alias("late_messages"))
    longer = Window.orderBy(F.col("delay_minutes").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    out = per_delay.select(
        "delay_minutes",
        "late_messages",
        F.coalesce(F.sum("late_messages").over(longer), F.lit(0)).alias("still_late"),
        F.sum("late_messages").over(Window.partitionBy()).alias("_all"),
    )
    return out.filter("delay_minutes IS NOT NULL").select(
        "delay_minutes", "late_messages", "still_late", (F.col("still_late") / F.col("_all")).alias("still_late_share")
    )
