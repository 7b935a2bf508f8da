"""Listing a landing folder as a table of objects.

``folder_listing`` reads a folder (recursively) with Spark's ``binaryFile``
source and keeps only each file's path, size and modification time, so file
contents are never read. The result has the columns of a landed-object listing
(bucket, name, size_bytes, updated, published, generation, content_type), with
names relative to the folder, so the discovery and announcement jobs run on a
live folder as on a listing table. Object metadata such as the published flag
is not part of a file system listing and stays NULL; the announcer keeps its
own flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The binary-file source's fixed schema; contents are pruned away when unused.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _root(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/") + "/"


def folder_listing(spark: SparkSession, folder: str, bucket: str) -> DataFrame:
    """The folder's current files as listing rows."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return _as_listing(files, _root(spark, folder), bucket)


def folder_listing_stream(spark: SparkSession, folder: str, bucket: str) -> DataFrame:
    """New files of the folder as a stream of listing rows.

    The stream's checkpoint remembers which files were listed, so each file
    arrives once, in the first micro-batch after it lands, however old its
    modification time.
    """
    files = (
        spark.readStream.schema(BINARY_FILE_SCHEMA)
        .format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "3650d")
        .load(folder)
    )
    return _as_listing(files, _root(spark, folder), bucket)


def _as_listing(files: DataFrame, root: str, bucket: str) -> DataFrame:
    return files.select(
        F.lit(None).cast("bigint").alias("generation"),
        F.lit(bucket).alias("bucket"),
        F.substring(F.col("path"), len(root) + 1, 1 << 30).alias("name"),
        F.col("length").alias("size_bytes"),
        F.lit(None).cast("string").alias("content_type"),
        F.col("modificationTime").alias("updated"),
        F.lit(None).cast("string").alias("published"),
    )
