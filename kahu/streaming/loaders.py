"""Continuous loaders: notifications and messages into the crash and restaurant tables.

- ``load_crash_files``: crash-file notifications are read tolerantly; each
  micro-batch joins its paths to the landed lines, keeps strictly valid crash
  lines and appends them. A file announced by two messages loads twice.
  Dropped notices and rejected lines go to side tables with their reasons.
- ``load_crash_messages``: crash records inside messages are cleaned leniently
  and appended to a table that must already exist; cut-short or unreadable
  messages are reported.
- ``load_restaurant_files``: restaurant-file notifications are read strictly
  (an unreadable one stops the job); each named file's valid lines are appended.
- ``announce_new_files``: qualifying landed crash files not yet flagged as
  published are announced once each and flagged.

Redelivered messages are dropped by streaming de-duplication on the message key,
with no limit of lateness: a message counts once, whenever it and its redeliveries
arrive. The state holds one key per message; the RocksDB state store keeps it on
disk, partitioned by key.

Lines come from a line source (``kahu.sources.lines``): landed lines stored by
file, or the named files themselves, so a micro-batch reads only what it names.
A plain table of lines also works and is read whole in each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kahu.functions.notices import strict_notice, tolerant_notice
from kahu.operators import ingest as I
from kahu.operators import landing as L
from kahu.operators import restaurants as RS
from kahu.operators import star as S
from kahu.schemas import CRASH_COLUMN_NAMES, RESTAURANT_COLUMNS
from kahu.sources.lines import TableLines
from kahu.sources.tables import VersionedTable, require_table
from kahu.streaming.io import BatchSink, read_batches, run_available

OUTBOX_SCHEMA = T.StructType(
    [T.StructField("gcs_path", T.StringType()), T.StructField("name", T.StringType()), T.StructField("payload", T.BinaryType())]
)
RAW_MESSAGE_SCHEMA = T.StructType(
    [T.StructField("message_id", T.LongType()), T.StructField("publish_time", T.TimestampType()), T.StructField("payload", T.BinaryType())]
)
LOSS_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("first_lost_record", T.LongType()),
        T.StructField("lost_records", T.LongType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def dedup_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Each message once, however late it or a redelivery arrives."""
    return stream.dropDuplicates(keys)


def _line_source(lines):
    return TableLines(lines) if isinstance(lines, DataFrame) else lines


def _paths_join_lines(batch_paths: DataFrame, lines) -> DataFrame:
    """Lines of every path in the batch, once per message naming the path."""
    paths = batch_paths.select("message_id", F.col("gcs_path").alias("path"))
    return _line_source(lines).for_paths(paths)


def load_crash_files(
    notices: DataFrame,
    lines,
    table: str,
    rejects: str,
    dropped: str,
    checkpoint: str,
    every: str | None = None,
):
    """Run the crash-file loader over all available notices (see module doc)."""
    fresh = dedup_stream(notices.filter(F.col("topic") == I.CRASH_TOPIC), ["topic", "message_id"])
    classified = fresh.select("message_id", "payload", tolerant_notice(F.col("payload")).alias("_r"))
    sink = BatchSink(notices.sparkSession, checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("message_id", "payload", "_r.reason", "_r.gcs_path").persist()
        good = batch.filter(F.col("reason").isNull())
        sink.append(batch.filter(F.col("reason").isNotNull()).select("message_id", "reason", "payload"), dropped, batch_id)
        judged = I.judge_lines(_paths_join_lines(good, lines), keep=("path", "line_no", "line", "message_id")).persist()
        sink.append(I.kept_lines(judged).select(*CRASH_COLUMN_NAMES), table, batch_id)
        sink.append(
            judged.filter(F.col("reason").isNotNull()).select("message_id", "path", "line_no", "reason", "column_name", "line"),
            rejects,
            batch_id,
        )
        judged.unpersist()
        batch.unpersist()

    return run_available(classified.writeStream.foreachBatch(load), checkpoint, every)


def load_crash_messages(
    spark: SparkSession, messages: DataFrame, table: str, losses: str, checkpoint: str, every: str | None = None
):
    """Run the message loader into an existing crash table (see module doc)."""
    require_table(spark, table)
    fresh = dedup_stream(messages, ["message_id"])
    split = I.split_messages(fresh)
    columns = spark.read.parquet(table).columns
    sink = BatchSink(spark, checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        require_table(spark, table)
        batch = batch.persist()
        records = I.message_records(batch).select(*CRASH_COLUMN_NAMES)
        sink.append(records.select(*[c for c in columns if c in CRASH_COLUMN_NAMES]), table, batch_id)
        sink.append(I.message_losses(batch), losses, batch_id)
        batch.unpersist()

    return run_available(split.writeStream.foreachBatch(load), checkpoint, every)


def load_restaurant_files(notices: DataFrame, lines, table: str, checkpoint: str, every: str | None = None):
    """Run the restaurant loader: strict notices, valid lines appended (see module doc)."""
    fresh = dedup_stream(notices.filter(F.col("topic") == I.RESTAURANT_TOPIC), ["topic", "message_id"])
    checked = fresh.select("message_id", "publish_time", strict_notice(F.col("payload")).alias("_r"))
    sink = BatchSink(notices.sparkSession, checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = batch.select(
            "message_id",
            F.when(
                F.col("_r.reason").isNotNull(),
                F.raise_error(F.concat(F.lit("invalid notification "), F.col("message_id").cast("string"))),
            )
            .otherwise(F.col("_r.gcs_path"))
            .cast("string")
            .alias("gcs_path"),
        ).persist()
        kept = I.parse_restaurant_lines(_paths_join_lines(paths, lines).select("path", "line_no", "line"))
        sink.append(kept.select(*[n for n, _ in RESTAURANT_COLUMNS]), table, batch_id)
        paths.unpersist()

    return run_available(checked.writeStream.foreachBatch(load), checkpoint, every)


def announce_new_files(spark: SparkSession, listing: DataFrame, outbox: str, flags: str, checkpoint: str, every: str | None = None):
    """Announce qualifying, unflagged crash files once each, and flag them.

    ``listing`` is a stream of folder listings; every micro-batch announces the
    qualifying objects whose flag is not exactly 'true' and that ``flags`` doesn't hold,
    writes one notification per object to ``outbox`` and then adds them to ``flags``.
    The flags outlive the checkpoint, so a new one announces nothing again; other jobs
    see them through ``kahu.operators.landing.with_flags``. In deployment it runs with
    ``every="10 minutes"``.
    """
    sink = BatchSink(spark, checkpoint)

    def announce(batch: DataFrame, batch_id: int) -> None:
        candidates = L.to_announce(L.with_flags(batch, read_batches(spark, flags, L.FLAG_SCHEMA))).dropDuplicates(["gcs_path"])
        # Both tables get the same files: the flags change what a second reading would find.
        new = candidates.checkpoint(eager=True)
        sink.append(new.select("gcs_path", "name", "payload"), outbox, batch_id)
        sink.append(new.select("gcs_path", F.lit(None).cast("bigint").alias("generation")), flags, batch_id)

    return run_available(listing.writeStream.foreachBatch(announce), checkpoint, every)


def capture_messages(messages: DataFrame, table: str, checkpoint: str, every: str | None = None):
    """Land the raw message stream, every delivery as it arrived, exactly once per delivery."""
    raw = messages.select("message_id", "publish_time", "payload")
    sink = BatchSink(messages.sparkSession, checkpoint)
    return run_available(raw.writeStream.foreachBatch(lambda df, bid: sink.append(df, table, bid)), checkpoint, every)


def current_restaurants(spark: SparkSession, table: str) -> DataFrame:
    """The merged restaurant table: one row per restaurant of a listed file."""
    merged = VersionedTable(spark, table, RS.MERGED_SCHEMA).read()
    return merged.filter("listed").select(*RS.TIMED_COLUMNS)


def merge_restaurant_snapshots(
    spark: SparkSession, lines: DataFrame, listing: Callable[[], DataFrame], table: str, checkpoint: str, every: str | None = None
):
    """Upsert each micro-batch of restaurant lines into the current restaurant table.

    Records of a listed file carry the file's update time; per restaurant the
    record with the greatest (file time, line number, path) wins, so a file that
    arrives late never overwrites a newer row and a rerun changes nothing.
    ``listing()`` is called in each batch, so it sees files listed since the last one.
    Records of a file not listed yet wait in the table, unseen by its readers, until a
    batch finds the file listed.
    """
    current = VersionedTable(spark, table, RS.MERGED_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current.replace(RS.merge_listed(current.read(), batch, listing()))

    return run_available(I.parse_restaurant_lines(lines).writeStream.foreachBatch(merge), checkpoint, every)


def merge_restaurant_history(
    spark: SparkSession, lines: DataFrame, listing: Callable[[], DataFrame], table: str, checkpoint: str, every: str | None = None
):
    """Keep the periods in which each restaurant's listing stayed the same, as files arrive.

    ``<table>/states`` gets each file's restaurants and ``<table>/periods`` is replaced from
    all of them: a day's file names nearly every restaurant, and an older file that arrives
    late can split a stored period, or put off its start. States of files not listed yet wait.
    """
    sink, periods = BatchSink(spark, checkpoint), VersionedTable(spark, f"{table}/periods", RS.PERIOD_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        sink.append(RS.file_states(batch), f"{table}/states", batch_id)
        periods.replace(RS.change_history(spark.read.parquet(f"{table}/states"), listing()))

    return run_available(I.parse_restaurant_lines(lines).writeStream.foreachBatch(merge), checkpoint, every)


def refresh_star_continuously(spark: SparkSession, crashes: DataFrame, star_root: str, checkpoint: str, every: str | None = None):
    """Keep a star schema current as crash rows arrive on a stream.

    Every micro-batch is merged with the incremental refresh: dimension ids
    never change, new tuples are numbered after the current maximum, and the
    batch's fact rows go to their own partition, so a replayed batch finds its
    tuples already numbered and rewrites the same fact partition.
    """
    star = S.Star(spark, star_root)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        S.refresh_star(spark, star, batch.persist(), batch_id=f"stream-{batch_id}")
        batch.unpersist()

    return run_available(crashes.writeStream.foreachBatch(refresh), checkpoint, every)
