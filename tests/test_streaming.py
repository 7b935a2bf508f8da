"""Streams equal their batch counterparts, also across restarts and redeliveries."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kahu.operators import ingest as I
from kahu.operators import landing as L
from kahu.schemas import CRASH_COLUMN_NAMES, CRASH_SCHEMA, RESTAURANT_SCHEMA
from kahu.sources.tables import MissingTableError
from kahu.streaming import aggregates as A
from kahu.streaming import loaders as LD
from kahu.sources.tables import VersionedTable
from kahu.streaming.io import provision_table, read_batches, stream_table
from kahu.plans import stream_jobs
from kahu.plans.stream_jobs import NOTICE_SCHEMA
from kahu.workspace import fresh_dir, path_exists


def _arrive_in_two(spark, source, name, order_col="publish_time"):
    """Split a table into an earlier and a later file in a landing folder; the later
    one also carries the first row of the earlier one again (a redelivery)."""
    folder = fresh_dir(spark, f"landing-{name}")
    rows = source.orderBy(order_col).collect()
    half = len(rows) // 2
    first = spark.createDataFrame(rows[:half], source.schema)
    second = spark.createDataFrame(rows[half:] + rows[:1], source.schema)
    return folder, first, second


def _counts(df, keys):
    def plain(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(plain(v) for v in r) for r in df.groupBy(*keys).count().collect()), key=repr)


def test_dedup_across_restarts(spark, medium_dir):
    notices = spark.read.parquet(f"{medium_dir}/file_notices.parquet")
    folder, first, second = _arrive_in_two(spark, notices, "notices")
    run = fresh_dir(spark, "test-dedup")
    first.write.mode("append").parquet(folder)
    A.dedup_notices(stream_table(spark, folder), f"{run}/out", f"{run}/ck")
    second.write.mode("append").parquet(folder)
    A.dedup_notices(stream_table(spark, folder), f"{run}/out", f"{run}/ck")
    A.dedup_notices(stream_table(spark, folder), f"{run}/out", f"{run}/ck")
    out = read_batches(spark, f"{run}/out", NOTICE_SCHEMA)
    assert out.count() == notices.dropDuplicates(["topic", "message_id"]).count()
    assert out.groupBy("topic", "message_id").count().filter("count > 1").count() == 0


def test_window_counts_across_restarts(spark, medium_dir):
    notices = spark.read.parquet(f"{medium_dir}/file_notices.parquet")
    folder, first, second = _arrive_in_two(spark, notices, "windows")
    run = fresh_dir(spark, "test-windows")
    first.write.mode("append").parquet(folder)
    A.notices_per_window(stream_table(spark, folder), f"{run}/out", f"{run}/ck")
    second.write.mode("append").parquet(folder)
    A.notices_per_window(stream_table(spark, folder), f"{run}/out", f"{run}/ck")
    got = sorted(tuple(r) for r in VersionedTable(spark, f"{run}/out", A.NOTICE_WINDOW_SCHEMA).read().select("topic", "window_start", "messages").collect())
    batch = notices.dropDuplicates(["topic", "message_id"]).groupBy(
        "topic", F.window("publish_time", "10 minutes").start.alias("window_start")
    ).count()
    assert got == sorted(tuple(r) for r in batch.collect())


def test_crash_file_loader_equals_batch_and_survives_restart(spark, medium_dir):
    notices = spark.read.parquet(f"{medium_dir}/file_notices.parquet")
    lines = spark.read.parquet(f"{medium_dir}/crash_csv_lines.parquet")
    folder, first, second = _arrive_in_two(spark, notices, "crash-files")
    run = fresh_dir(spark, "test-crash-files")

    def load():
        LD.load_crash_files(
            stream_table(spark, folder), lines, f"{run}/t", f"{run}/rej", f"{run}/drop", f"{run}/ck"
        )

    first.write.mode("append").parquet(folder)
    load()
    second.write.mode("append").parquet(folder)
    load()
    load()
    got = read_batches(spark, f"{run}/t", CRASH_SCHEMA).select(*CRASH_COLUMN_NAMES)
    paths = I.extract_paths_tolerant(I.topic_notices(notices, I.CRASH_TOPIC))
    kept = I.parse_crash_lines_strict(lines)
    expected = kept.join(paths.select(F.col("gcs_path").alias("path")), "path").select(*CRASH_COLUMN_NAMES)
    assert _counts(got, CRASH_COLUMN_NAMES) == _counts(expected, CRASH_COLUMN_NAMES)


def test_message_loader_needs_existing_table(spark, small_dir):
    run = fresh_dir(spark, "test-no-table")
    messages = stream_table(spark, f"{small_dir}/crash_messages.parquet")
    with pytest.raises(MissingTableError):
        LD.load_crash_messages(spark, messages, f"{run}/t", f"{run}/loss", f"{run}/ck")
    assert not path_exists(spark, f"{run}/t")


def test_message_loader_equals_batch(spark, medium_dir):
    run = fresh_dir(spark, "test-messages")
    provision_table(spark, CRASH_SCHEMA, f"{run}/t")
    path = f"{medium_dir}/crash_messages.parquet"
    for _ in range(2):
        LD.load_crash_messages(spark, stream_table(spark, path), f"{run}/t", f"{run}/loss", f"{run}/ck")
    got = read_batches(spark, f"{run}/t", CRASH_SCHEMA)
    expected = I.parse_crash_messages_lenient(spark.read.parquet(path)).select(*CRASH_COLUMN_NAMES)
    assert _counts(got, CRASH_COLUMN_NAMES) == _counts(expected, CRASH_COLUMN_NAMES)
    losses = read_batches(spark, f"{run}/loss", LD.LOSS_SCHEMA)
    assert losses.count() == I.message_rejects(spark.read.parquet(path)).count()


def test_announcer_announces_each_file_once(spark, medium_dir):
    listing = spark.read.parquet(f"{medium_dir}/landed_files.parquet")
    folder = fresh_dir(spark, "test-listing")
    run = fresh_dir(spark, "test-announce")
    listing.write.mode("append").parquet(folder)
    LD.announce_new_files(spark, stream_table(spark, folder), f"{run}/out", f"{run}/flags", f"{run}/ck")
    first = read_batches(spark, f"{run}/out", LD.OUTBOX_SCHEMA).count()
    assert first == L.to_announce(listing).count()
    # A later listing of the same objects announces nothing new.
    listing.write.mode("append").parquet(folder)
    LD.announce_new_files(spark, stream_table(spark, folder), f"{run}/out", f"{run}/flags", f"{run}/ck")
    assert read_batches(spark, f"{run}/out", LD.OUTBOX_SCHEMA).count() == first


def test_fatal_running_counts_equal_batch(spark, medium_dir):
    messages = spark.read.parquet(f"{medium_dir}/crash_messages.parquet")
    folder, first, second = _arrive_in_two(spark, messages, "fatal")
    run = fresh_dir(spark, "test-fatal")
    first.write.mode("append").parquet(folder)
    A.fatal_locations_running(stream_table(spark, folder), f"{run}/out", f"{run}/ck")
    second.write.mode("append").parquet(folder)
    A.fatal_locations_running(stream_table(spark, folder), f"{run}/out", f"{run}/ck")
    got = sorted(tuple(r) for r in VersionedTable(spark, f"{run}/out", A.FATAL_RUNNING_SCHEMA).read().collect())
    records = I.parse_crash_messages_lenient(messages)
    expected = records.filter((F.col("fatalcount") > 0) & F.col("crashlocation1").isNotNull()).groupBy("crashlocation1").count()
    assert got == sorted(tuple(r) for r in expected.collect())


def test_scheduled_announcer_matches_one_off_run(spark, medium_dir):
    listing = spark.read.parquet(f"{medium_dir}/landed_files.parquet")
    folder = fresh_dir(spark, "test-listing-scheduled")
    listing.write.mode("append").parquet(folder)
    run = fresh_dir(spark, "test-announce-scheduled")
    query = LD.announce_new_files(
        spark, stream_table(spark, folder), f"{run}/out", f"{run}/flags", f"{run}/ck", every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(r.gcs_path for r in read_batches(spark, f"{run}/out", LD.OUTBOX_SCHEMA).collect())
    assert got == sorted(r.gcs_path for r in L.to_announce(listing).collect())


def test_failed_batch_replays_without_duplicates(spark, medium_dir, monkeypatch):
    notices = spark.read.parquet(f"{medium_dir}/file_notices.parquet")
    lines = spark.read.parquet(f"{medium_dir}/crash_csv_lines.parquet")
    run = fresh_dir(spark, "test-replay")
    real_write = LD.BatchSink.append
    calls = []

    def failing_write(sink, df, path, batch_id):
        real_write(sink, df, path, batch_id)
        calls.append(path)
        if path.endswith("/t"):
            raise RuntimeError("made-up failure after the crash rows were written")

    monkeypatch.setattr(LD.BatchSink, "append", failing_write)
    with pytest.raises(Exception):
        LD.load_crash_files(stream_table(spark, f"{medium_dir}/file_notices.parquet"), lines, f"{run}/t", f"{run}/r", f"{run}/d", f"{run}/ck")
    assert any(p.endswith("/t") for p in calls)
    monkeypatch.setattr(LD.BatchSink, "append", real_write)
    LD.load_crash_files(stream_table(spark, f"{medium_dir}/file_notices.parquet"), lines, f"{run}/t", f"{run}/r", f"{run}/d", f"{run}/ck")
    got = read_batches(spark, f"{run}/t", CRASH_SCHEMA).select(*CRASH_COLUMN_NAMES)
    paths = I.extract_paths_tolerant(I.topic_notices(notices, I.CRASH_TOPIC))
    expected = I.parse_crash_lines_strict(lines).join(paths.select(F.col("gcs_path").alias("path")), "path")
    assert _counts(got, CRASH_COLUMN_NAMES) == _counts(expected.select(*CRASH_COLUMN_NAMES), CRASH_COLUMN_NAMES)


def test_star_kept_current_from_a_crash_stream(spark, small_dir):
    from kahu.operators import star as S
    from kahu.schemas import DIMENSIONS

    crashes = spark.read.parquet(f"{small_dir}/crash_records.parquet")
    older = crashes.filter(F.col("crashyear").isNull() | (F.col("crashyear") < 2015))
    newer = crashes.filter(F.col("crashyear") >= 2015)
    folder = fresh_dir(spark, "test-crash-stream")
    root = fresh_dir(spark, "test-stream-star")
    older.write.mode("append").parquet(folder)
    LD.refresh_star_continuously(spark, stream_table(spark, folder), root, f"{root}/ck")
    star = S.Star(spark, root)
    first_ids = {tuple(r[1:]): r[0] for r in star.dim("dim_location").collect()}
    newer.write.mode("append").parquet(folder)
    LD.refresh_star_continuously(spark, stream_table(spark, folder), root, f"{root}/ck")
    LD.refresh_star_continuously(spark, stream_table(spark, folder), root, f"{root}/ck")
    after = {tuple(r[1:]): r[0] for r in star.dim("dim_location").collect()}
    assert all(after[k] == v for k, v in first_ids.items())
    assert sorted(after.values()) == list(range(1, len(after) + 1))
    assert set(after) == {tuple(r) for r in crashes.select("crashlocation1", "crashlocation2").distinct().collect()}
    assert star.fact().count() == S.fact_rows(crashes).count()
    for name, (id_col, keys) in DIMENSIONS.items():
        ids = [r[0] for r in star.dim(name).select(id_col).collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1))


def test_restaurant_loader_stops_on_an_unreadable_notification(spark, medium_dir):
    lines = spark.read.parquet(f"{medium_dir}/restaurant_csv_lines.parquet")
    folder = fresh_dir(spark, "test-bad-notice")
    run = fresh_dir(spark, "test-bad-notice-run")
    # Made-up notification for the test: a restaurant-file notice without a path key.
    spark.createDataFrame(
        [(1, "restaurant-files", dt.datetime(2025, 1, 1), b"{}")],
        "message_id bigint, topic string, publish_time timestamp, payload binary",
    ).write.parquet(folder)
    with pytest.raises(Exception):
        LD.load_restaurant_files(stream_table(spark, folder), lines, f"{run}/t", f"{run}/ck")
    assert read_batches(spark, f"{run}/t", RESTAURANT_SCHEMA).count() == 0


def test_feeds_share_a_table_with_other_writers(spark, small_dir):
    crashes = spark.read.parquet(f"{small_dir}/crash_records.parquet").select(*CRASH_COLUMN_NAMES)
    files = stream_jobs.load_crash_files(spark, small_dir)
    messages = stream_jobs.load_crash_messages(spark, small_dir)
    expected = _counts(crashes.union(files).union(messages), CRASH_COLUMN_NAMES)
    assert _counts(stream_jobs.load_all_crash_feeds(spark, small_dir), CRASH_COLUMN_NAMES) == expected


def test_a_new_checkpoint_adds_and_keeps(spark, small_dir):
    run = fresh_dir(spark, "test-new-checkpoint")
    messages = f"{small_dir}/crash_messages.parquet"
    for checkpoint in ("a", "b"):
        LD.capture_messages(stream_table(spark, messages), f"{run}/t", f"{run}/{checkpoint}")
    assert spark.read.parquet(f"{run}/t").count() == 2 * spark.read.parquet(messages).count()


def test_messages_months_late_arrive_once(spark):
    schema = "message_id bigint, topic string, publish_time timestamp, payload binary"
    folder, run = fresh_dir(spark, "test-late"), fresh_dir(spark, "test-late-run")
    new, old = dt.datetime(2025, 6, 1), dt.datetime(2025, 1, 1)
    # Made-up notices: the second file brings one published five months earlier, twice, and a redelivery.
    for rows in ([(1, "crash-files", new, b"{}")], [(2, "crash-files", old, b"{}")] * 2 + [(1, "crash-files", new, b"{}")], [(2, "crash-files", old, b"{}")]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
        A.dedup_notices(stream_table(spark, folder), f"{run}/out", f"{run}/ck")
        A.notices_per_window(stream_table(spark, folder), f"{run}/windows", f"{run}/ck-windows")
    assert sorted(r.message_id for r in read_batches(spark, f"{run}/out", NOTICE_SCHEMA).collect()) == [1, 2]
    windows = VersionedTable(spark, f"{run}/windows", A.NOTICE_WINDOW_SCHEMA).read().orderBy("window_start")
    assert [(r.window_start, r.messages) for r in windows.collect()] == [(old, 1), (new, 1)]


def test_flags_outlive_the_checkpoint(spark, small_dir):
    listing = spark.read.parquet(f"{small_dir}/landed_files.parquet")
    folder, run = fresh_dir(spark, "test-flags"), fresh_dir(spark, "test-flags-run")
    listing.write.parquet(folder)
    for checkpoint in ("a", "b"):
        LD.announce_new_files(spark, stream_table(spark, folder), f"{run}/out", f"{run}/flags", f"{run}/{checkpoint}")
    assert spark.read.parquet(f"{run}/out").count() == L.to_announce(listing).count() > 0
    assert L.to_announce(L.with_flags(listing, spark.read.parquet(f"{run}/flags"))).count() == 0
