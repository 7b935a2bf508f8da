"""The landing folder: discovering crash files, announcing them, auditing loads.

The folder listing is a table with one row per live object (bucket, name,
size, update time and a ``published`` flag). A crash file qualifies when its
bucket is the crash bucket and its whole name starts with the prefix and ends
with the suffix, case-sensitively; names with folders count when the whole
name starts with the prefix. A file is unpublished unless its flag is exactly
``'true'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kahu.functions.notices import notification_payload

CRASH_BUCKET = "crash-landing-zone"
CRASH_PREFIX = "data_"
CRASH_SUFFIX = ".csv"


def object_uri(bucket: Column | str = "bucket", name: Column | str = "name") -> Column:
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    n = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit("gs://"), b, F.lit("/"), n)


def qualifies(prefix: str = CRASH_PREFIX, suffix: str = CRASH_SUFFIX) -> Column:
    return F.col("name").startswith(prefix) & F.col("name").endswith(suffix)


def discover(listing: DataFrame, bucket: str = CRASH_BUCKET, prefix: str = CRASH_PREFIX, suffix: str = CRASH_SUFFIX) -> DataFrame:
    """Objects of the crash bucket whose whole name has the prefix and suffix."""
    found = listing.filter((F.col("bucket") == bucket) & qualifies(prefix, suffix))
    return found.select(object_uri().alias("gcs_path"), "name", "published", "updated", "size_bytes")


def payloads(listing: DataFrame) -> DataFrame:
    """The notification bytes for every listed object."""
    uri = object_uri()
    return listing.select("generation", uri.alias("gcs_path"), notification_payload(uri).alias("payload"))


def unpublished(listing: DataFrame) -> Column:
    return ~F.coalesce(F.col("published") == "true", F.lit(False))


#: A file that was announced. Without a generation, every version of the object counts as announced.
FLAG_SCHEMA = "gcs_path string, generation bigint"


def with_flags(listing: DataFrame, flags: DataFrame) -> DataFrame:
    """The listing with the published flag set on every file that an announcer flagged since."""
    per_file = flags.groupBy(F.col("gcs_path").alias("_flagged")).agg(
        F.collect_set("generation").alias("_generations"), F.bool_or(F.col("generation").isNull()).alias("_every")
    )
    joined = listing.join(per_file, object_uri() == F.col("_flagged"), "left")
    flagged = F.col("_every") | F.array_contains("_generations", F.col("generation"))
    return joined.withColumn("published", F.when(flagged, F.lit("true")).otherwise(F.col("published"))).select(*listing.columns)


def to_announce(listing: DataFrame, bucket: str = CRASH_BUCKET, prefix: str = CRASH_PREFIX, suffix: str = CRASH_SUFFIX) -> DataFrame:
    """Qualifying objects not yet flagged as published, with their payloads."""
    found = listing.filter((F.col("bucket") == bucket) & qualifies(prefix, suffix) & unpublished(listing))
    uri = object_uri()
    return found.select(uri.alias("gcs_path"), "name", "generation", notification_payload(uri).alias("payload"))


def notices_per_path(paths: DataFrame) -> DataFrame:
    """Distinct notification messages per announced path."""
    return paths.groupBy("gcs_path").agg(F.countDistinct("message_id").alias("notices"))


def flag_mismatches(listing: DataFrame, paths: DataFrame, bucket: str = CRASH_BUCKET) -> DataFrame:
    """Files announced but not flagged, and files flagged but never announced."""
    files = listing.filter((F.col("bucket") == bucket) & qualifies()).select("name", "published", object_uri().alias("gcs_path"))
    counted = files.join(notices_per_path(paths), "gcs_path", "left").select(
        "name", "published", F.coalesce(F.col("notices"), F.lit(0)).cast("bigint").alias("notices")
    )
    flagged = F.coalesce(F.col("published") == "true", F.lit(False))
    kind = F.when((F.col("notices") > 0) & ~flagged, F.lit("announced_not_flagged")).when(
        (F.col("notices") == 0) & flagged, F.lit("flagged_not_announced")
    )
    return counted.select("name", "published", "notices", kind.alias("kind")).filter(F.col("kind").isNotNull())


def load_audit(listing: DataFrame, paths: DataFrame, judged_lines: DataFrame, bucket: str = CRASH_BUCKET) -> DataFrame:
    """Per crash-bucket object: qualifies, notices, lines, kept and rejected lines."""
    files = listing.filter(F.col("bucket") == bucket).select(
        "name", "published", qualifies().alias("qualifies"), object_uri().alias("gcs_path")
    )
    per_file = judged_lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("kept_lines")
    )
    out = files.join(notices_per_path(paths), "gcs_path", "left").join(
        per_file, files["gcs_path"] == per_file["path"], "left"
    )
    lines = F.coalesce(F.col("lines"), F.lit(0))
    kept = F.coalesce(F.col("kept_lines"), F.lit(0))
    return out.select(
        "name",
        "published",
        "qualifies",
        F.coalesce(F.col("notices"), F.lit(0)).cast("bigint").alias("notices"),
        lines.cast("bigint").alias("lines"),
        kept.cast("bigint").alias("kept_lines"),
        (lines - kept).cast("bigint").alias("rejected_lines"),
    )


def redeliveries(notices: DataFrame, messages: DataFrame, records_topic: str = "crash-records") -> DataFrame:
    """Messages delivered more than once on either stream, with their delivery count."""
    both = notices.select("topic", "message_id", "publish_time").unionByName(
        messages.select(F.lit(records_topic).alias("topic"), "message_id", "publish_time")
    )
    grouped = both.groupBy("topic", "message_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("publish_time").alias("first_publish_time")
    )
    return grouped.filter(F.col("deliveries") > 1)


def announcement_latency(listing: DataFrame, paths: DataFrame, bucket: str = CRASH_BUCKET) -> DataFrame:
    """Per qualifying crash file: when it was written, when it was first announced, and the wait.

    Files never announced keep NULL notice time and latency.
    """
    files = discover(listing, bucket)
    first = paths.groupBy("gcs_path").agg(
        F.min("publish_time").alias("first_notice_time"), F.countDistinct("message_id").alias("notices")
    )
    joined = files.join(first, "gcs_path", "left")
    latency = F.unix_micros("first_notice_time") - F.unix_micros("updated")
    return joined.select(
        "name",
        "updated",
        "first_notice_time",
        F.coalesce(F.col("notices"), F.lit(0)).cast("bigint").alias("notices"),
        (latency / 1e6).alias("latency_seconds"),
    )


def identical_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content (every line at its line number) equals another file's.

    Each file is reduced to a fingerprint: its line count and two sums of
    64-bit hashes of (line number, line) with different seeds, summed exactly as
    decimals. Fingerprints are computed with partial aggregation, so lines
    never move; only one row per file is shuffled. Groups are counted with
    partial aggregation too and joined back, so one content shared by very many
    files, such as a header alone, is never gathered in one task. One row per
    file in a group of two or more: path, lines, copies (files with that
    content) and first_path (the smallest path of the group).
    """

    wide = "decimal(38,0)"
    content = ["lines", "_h1", "_h2"]
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64(F.lit(1), "line_no", "line").cast(wide)).alias("_h1"),
        F.sum(F.xxhash64(F.lit(2), "line_no", "line").cast(wide)).alias("_h2"),
    )
    repeated = per_file.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path")).filter("copies > 1")
    return per_file.join(repeated, content).select("path", "lines", "copies", "first_path")
