"""Runnable scheduled jobs that take in what landed and bring the results up to date.

Each run works on tables of its own, set up from the data folder, so it can be repeated. In a
deployment the same library calls take stable paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kahu.operators import reports as R
from kahu.operators import star as S
from kahu.plans.landed_lines import landed_lines
from kahu.plans.landing_jobs import flags_path
from kahu.plans.stream_jobs import load_all_crash_feeds
from kahu.schemas import CRASH_COLUMN_NAMES, CRASH_SCHEMA
from kahu.sources.tables import read_table
from kahu.streaming import cycles as C
from kahu.streaming.io import provision_table, read_batches
from kahu.workspace import fresh_dir


def run_landing_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announce each unflagged crash file, load its valid records, flag it; then the listing as other jobs see it."""
    run = fresh_dir(spark, "landing-cycle")
    provision_table(spark, CRASH_SCHEMA, f"{run}/crash_records")
    listing, lines = read_table(spark, data_dir, "landed_files"), landed_lines(spark, data_dir, "crash_csv_lines")
    after = C.landing_cycle(
        spark, listing, lines, flags_path(spark) or f"{run}/flags", f"{run}/outbox", f"{run}/crash_records", f"{run}/state"
    )
    return after.select("generation", "bucket", "name", "published", "announced", "loaded_rows")


def recover_rejected_crash_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash records put together from lines that the strict check rejects, and added to a crash table."""
    run = fresh_dir(spark, "recovered-lines")
    provision_table(spark, CRASH_SCHEMA, f"{run}/crash_records")
    C.recover_lines(
        spark, read_table(spark, data_dir, "crash_csv_lines"), f"{run}/crash_records", f"{run}/recovered", f"{run}/given_up", f"{run}/state"
    )
    places = "path string, line_no bigint, line_count bigint"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CRASH_SCHEMA.fields)
    return read_batches(spark, f"{run}/recovered", f"{places}, {columns}").select("path", "line_no", "line_count", *CRASH_COLUMN_NAMES)


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in both crash feeds, rebuild the star and the training table, and answer every periodic report."""
    star = S.write_star(spark, load_all_crash_feeds(spark, data_dir), fresh_dir(spark, "refreshed-star"))
    S.write_training_data(star)
    return R.all_periodic(star)
