"""Reading landed tables and writing managed tables.

Landed tables are Parquet files named ``<name>.parquet`` in a data folder.
Managed tables (dimensions, facts, training data, loaded crash rows) are
Parquet folders; writers follow the three modes the ingest and star jobs need:
append-and-create, append-to-existing-only, and replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kahu.workspace import file_names, fresh_dir, path_exists, remove_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


VERSION = "version="


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    """Versions of a managed table from the newest on, incomplete ones included."""
    if not path_exists(spark, path):
        return []
    return sorted((int(n.removeprefix(VERSION)) for n in file_names(spark, path) if n.startswith(VERSION)), reverse=True)


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of a managed table's newest complete version, if there is one."""
    folders = (f"{path}/{VERSION}{n}" for n in version_numbers(spark, path))
    return next((folder for folder in folders if path_exists(spark, f"{folder}/_SUCCESS")), None)


def replace_table(df: DataFrame, path: str, *partition_by: str) -> str:
    """Replace a managed table with a query result; returns the new version's folder.

    Every replacement is a version of its own. Readers take the newest complete one, so a
    failed or killed write leaves the table as it was, and results read from an earlier
    version can still be read afterwards. Earlier versions stay until the storage's own
    retention removes them.
    """
    spark = df.sparkSession
    folder = f"{path}/{VERSION}{max(version_numbers(spark, path), default=-1) + 1}"
    df.write.partitionBy(*partition_by).parquet(folder)
    return folder


class VersionedTable:
    """A managed table that one run replaces many times, as a stream does with each micro-batch.

    A replacement leaves the version before it to those who still read it, and removes
    older ones that this run wrote.
    """

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path, schema
        self.written: list[str] = []

    def read(self) -> DataFrame:
        """The newest complete version; empty before the first."""
        folder = current_version(self.spark, self.path)
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)

    def replace(self, df: DataFrame) -> None:
        self.written.append(replace_table(df, self.path))
        while len(self.written) > 2:
            remove_folder(self.spark, self.written.pop(0))


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """An intermediate result written to the shared folder and read back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_create(df: DataFrame, path: str) -> None:
    """Append rows, creating the table when it is missing."""
    df.write.mode("append").parquet(path)


class MissingTableError(RuntimeError):
    """A job that must append to an existing table found none."""


def require_table(spark: SparkSession, path: str) -> None:
    if not path_exists(spark, path):
        raise MissingTableError(f"table does not exist: {path}")


def append_existing(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append rows to a table that must already exist; never create it."""
    require_table(spark, path)
    existing = spark.read.parquet(path)
    df.select(*existing.columns).write.mode("append").parquet(path)


# A table of this many file splits is read in parallel well enough as it is.
SPREAD_SPLITS = 32


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a small table's scan over the cores.

    CPU-heavy parsing of a table stored as a few row groups would otherwise run in a
    few tasks. Only tables of fewer than ``SPREAD_SPLITS`` splits (4 GB at the default
    split size) are dealt out; larger ones are never shuffled for it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SPREAD_SPLITS):
        return df.repartition(cores)
    return df


# A join side whose size only a run can tell is broadcast up to this many bytes.
BROADCAST_BYTES = 64 << 20
# What a row and a value take beside the text in them, at most.
VALUE_BYTES = 16


def measured_bytes(df: DataFrame) -> int:
    """The size of all rows in memory: text by its length, all else at a fixed size."""
    size = F.lit(VALUE_BYTES * (len(df.columns) + 1)).cast("bigint")
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
    return df.agg(F.sum(size)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast where its measured size allows one.

    For sides computed from streams or aggregations, whose size Spark can't estimate;
    it decides by itself for stored tables.
    """
    return F.broadcast(df) if measured_bytes(df) <= BROADCAST_BYTES else df
