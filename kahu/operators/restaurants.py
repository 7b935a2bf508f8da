"""Restaurant snapshots: one current row per restaurant, and summaries of it.

Each landed file is one day's snapshot of many restaurants. The current table
holds, per restaurant, the record with the latest file time (the listing's
``updated``), then the largest line number, then the greatest path. Picking a
maximum is associative and commutative, so merging files one at a time in any
order, or re-merging a file, gives the same table; the latest-wins choice is a
partially-aggregated ``max`` over a struct that leads with the ordering keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kahu.operators.landing import object_uri
from kahu.schemas import RESTAURANT_COLUMNS, RESTAURANT_SCHEMA

VALUE_COLUMNS = [n for n, _ in RESTAURANT_COLUMNS if n != "restaurant_id"]
SNAPSHOT_COLUMNS = [n for n, _ in RESTAURANT_COLUMNS] + ["source_path"]


def file_times(listing: DataFrame) -> DataFrame:
    return listing.select(object_uri().alias("path"), F.col("updated").alias("file_time"))


def with_file_time(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Records of listed files, with the file's update time; unlisted files are ignored."""
    return records.join(file_times(listing), "path")


TIMED_COLUMNS = ["restaurant_id", *VALUE_COLUMNS, "file_time", "line_no", "path"]
TIMED_SCHEMA = T.StructType(
    [
        *[f for f in RESTAURANT_SCHEMA.fields],
        T.StructField("file_time", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


# The table that snapshots are merged into also holds records of files not listed yet.
MERGED_SCHEMA = T.StructType([*TIMED_SCHEMA.fields, T.StructField("listed", T.BooleanType())])


def latest_timed(timed: DataFrame, *within: Column) -> DataFrame:
    """One timed row per restaurant: the record with the greatest (file_time, line_no, path).

    With ``within``, one per restaurant and value of these columns.
    """
    best = F.max(F.struct("file_time", "line_no", "path", *VALUE_COLUMNS)).alias("_best")
    picked = timed.groupBy("restaurant_id", *within).agg(best)
    return picked.select("restaurant_id", *[F.col(f"_best.{c}").alias(c) for c in TIMED_COLUMNS[1:]], *picked.columns[1:-1])


def merge_listed(merged: DataFrame, incoming: DataFrame, listing: DataFrame) -> DataFrame:
    """Merge new records, and those that waited for the listing of their file.

    A restaurant has one row from listed files, and one row per file not listed yet.
    """
    untimed = ["restaurant_id", *VALUE_COLUMNS, "line_no", "path"]
    waiting = merged.filter("NOT listed").select(*untimed).unionByName(incoming.select(*untimed))
    files = file_times(listing).withColumn("listed", F.lit(True))
    timed = waiting.join(files, "path", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    together = merged.filter("listed").unionByName(timed)
    unlisted_path = F.when(~F.col("listed"), F.col("path")).alias("unlisted_path")
    return latest_timed(together, F.col("listed"), unlisted_path).drop("unlisted_path")


def merge_snapshot(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming timed records into the timed current table (upsert, latest wins)."""
    return latest_timed(current.select(*TIMED_COLUMNS).unionByName(incoming.select(*TIMED_COLUMNS)))


def as_snapshot(timed_current: DataFrame) -> DataFrame:
    """A timed current table in its published form: the winning file's path as source_path."""
    return timed_current.select("restaurant_id", *VALUE_COLUMNS, F.col("path").alias("source_path"))


def latest_per_restaurant(timed: DataFrame) -> DataFrame:
    """The current snapshot: one row per restaurant with the path of its winning file."""
    return as_snapshot(latest_timed(timed))


def rating_by_location(snapshot: DataFrame) -> DataFrame:
    rate = F.when(~F.isnan("rate"), F.col("rate"))
    return snapshot.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.avg(rate).alias("avg_rate"),
        F.sum("votes").cast("bigint").alias("total_votes"),
        F.avg("approx_cost_for_two").alias("avg_cost_for_two"),
    )


def daily_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("restaurant_id").alias("restaurants")
    )


def rating_trend(timed: DataFrame) -> DataFrame:
    """Per location and snapshot file: the file's day, restaurants in it and their mean rating.

    Every landed snapshot counts, not only the current rows, so rating changes
    over time stay visible. A restaurant repeated within one file counts once
    (its latest line), and NaN rates are left out of the mean.
    """
    per_file = timed.groupBy("path", "restaurant_id").agg(
        F.max(F.struct("line_no", "location_id", "rate")).alias("_last"), F.first("file_time").alias("file_time")
    )
    rate = F.when(~F.isnan("_last.rate"), F.col("_last.rate"))
    return per_file.groupBy(F.col("_last.location_id").alias("location_id"), "path").agg(
        F.to_date(F.min("file_time")).alias("snapshot_day"),
        F.count(F.lit(1)).alias("restaurants"),
        F.avg(rate).alias("avg_rate"),
    )


LISTED_VALUES = ["location_id", "cuisine_id", "rate", "approx_cost_for_two"]
PERIOD_SCHEMA = T.StructType(
    [f for f in RESTAURANT_SCHEMA.fields if f.name in ("restaurant_id", *LISTED_VALUES)]
    + [T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
)


def file_states(records: DataFrame) -> DataFrame:
    """Each restaurant once per file, as its last line there says."""
    last = F.max(F.struct("line_no", *LISTED_VALUES)).alias("last")
    return records.groupBy("restaurant_id", "path").agg(last).select("restaurant_id", "path", "last.*")


def change_history(states: DataFrame, listing: DataFrame) -> DataFrame:
    """The periods in which a restaurant's location, cuisine, rate and cost stayed the same.

    ``states`` may hold parts of a file more than once; its last line counts. A period ends
    where the next one starts, so files without the restaurant don't end it.
    """
    timed = states.join(file_times(listing), "path")
    latest = F.max(F.struct("line_no", "path", *LISTED_VALUES)).alias("latest")
    in_time = timed.groupBy("restaurant_id", "file_time").agg(latest)
    values = F.struct(*[F.col(f"latest.{c}").alias(c) for c in LISTED_VALUES])
    by_time = Window.partitionBy("restaurant_id").orderBy("file_time")
    compared = in_time.select("restaurant_id", "file_time", values.alias("own"), F.lag(values).over(by_time).alias("before"))
    # Not-a-number equals itself here.
    starts = compared.filter(F.col("before").isNull() | ~F.col("own").eqNullSafe(F.col("before")))
    return starts.select(
        "restaurant_id", "own.*", F.col("file_time").alias("valid_from"), F.lead("file_time").over(by_time).alias("valid_to")
    )
