"""Scheduled batch runs that do each piece of work once, also when one of them dies half-way.

A run first writes down what it is going to take in. If it dies, the next one finds that plan
open and completes it: every table that the run adds to takes each plan's rows once
(``kahu.streaming.io.BatchSink``). Only then is new work looked for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kahu.operators import ingest as I
from kahu.operators import landing as L
from kahu.operators import recovery as V
from kahu.schemas import CRASH_COLUMN_NAMES
from kahu.sources.lines import TableLines
from kahu.sources.tables import VERSION, current_version, replace_table
from kahu.streaming.io import BatchSink, read_batches
from kahu.workspace import path_exists

LOADED_SCHEMA = "generation bigint, gcs_path string, loaded_rows bigint"


class Runs:
    """The plans of past runs, and which of them are done. ``state`` is a folder of its own."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark, self.plans, self.done = spark, f"{state}/plans", f"{state}/done"
        self.sink = BatchSink(spark, state)

    def take(self, find: Callable[[], DataFrame]) -> tuple[int, DataFrame]:
        """The number and plan of the run to do now: the open one, or a new one."""
        plan = current_version(self.spark, self.plans)
        if plan is None or path_exists(self.spark, f"{self.done}/{plan.rpartition(VERSION)[2]}"):
            found = find()
            plan = replace_table(found.coalesce(1) if found.isEmpty() else found, self.plans)
        return int(plan.rpartition(VERSION)[2]), self.spark.read.parquet(plan)

    def finish(self, number: int) -> None:
        self.spark.range(1).coalesce(1).write.parquet(f"{self.done}/{number}")


def landing_cycle(spark: SparkSession, listing: DataFrame, lines, flags: str, outbox: str, table: str, state: str) -> DataFrame:
    """Announce every unflagged crash file, load its valid records, and flag it.

    ``lines`` is a table of lines or any other line source. Files are flagged in ``flags``,
    where all jobs on the listing find them (``kahu.operators.landing.with_flags``), so a run
    with a new ``state`` announces none of them again. Returns the listing after the run, with
    ``announced`` and ``loaded_rows``.
    """
    runs = Runs(spark, state)
    number, plan = runs.take(lambda: L.to_announce(L.with_flags(listing, read_batches(spark, flags, L.FLAG_SCHEMA))))
    runs.sink.append(plan.select("gcs_path", "name", "payload"), outbox, number)
    source = TableLines(lines) if isinstance(lines, DataFrame) else lines
    named = source.for_paths(plan.select(F.col("generation").alias("message_id"), F.col("gcs_path").alias("path")))
    judged = I.judge_lines(named, keep=("message_id", "path", "line_no"))
    kept = I.kept_lines(judged, ids=("message_id", "path")).persist()
    runs.sink.append(kept.select(*CRASH_COLUMN_NAMES), table, number)
    counts = kept.groupBy(F.col("message_id").alias("generation"), F.col("path").alias("gcs_path")).agg(F.count(F.lit(1)).alias("loaded_rows"))
    loaded = f"{state}/loaded"
    runs.sink.append(counts, loaded, number)
    kept.unpersist()
    runs.sink.append(plan.select("gcs_path", "generation"), flags, number)
    runs.finish(number)

    own = plan.select(F.col("generation").alias("_generation"), F.col("gcs_path").alias("_path"), F.lit(True).alias("announced"))
    rows = read_batches(spark, loaded, LOADED_SCHEMA).toDF("_generation", "_path", "loaded_rows")
    result = L.with_flags(listing, read_batches(spark, flags, L.FLAG_SCHEMA))
    same = F.col("_generation").eqNullSafe(F.col("generation")) & (F.col("_path") == L.object_uri())
    result = result.join(own, same, "left").drop("_generation", "_path").join(rows, same, "left").drop("_generation", "_path")
    announced = F.coalesce("announced", F.lit(False))
    return result.withColumn("announced", announced).withColumn("loaded_rows", F.when(announced, F.coalesce("loaded_rows", F.lit(0))).otherwise(0).cast("bigint"))


def recover_lines(spark: SparkSession, lines: DataFrame, table: str, recovered: str, given_up: str, state: str) -> None:
    """Add the records that can be made of rejected crash lines to the crash table.

    A file is taken once: a later run only looks at files that no earlier one took.
    ``recovered`` keeps the records with their place, ``given_up`` the others with a reason.
    """
    runs = Runs(spark, state)
    taken = f"{state}/taken"
    number, plan = runs.take(lambda: lines.select("path").distinct().join(read_batches(spark, taken, "path string"), "path", "left_anti"))
    found, lost = V.recover(lines.join(plan, "path", "left_semi"))
    found = found.persist()
    runs.sink.append(found, recovered, number)
    runs.sink.append(found.select(*CRASH_COLUMN_NAMES), table, number)
    found.unpersist()
    runs.sink.append(lost, given_up, number)
    runs.sink.append(plan, taken, number)
    runs.finish(number)
