"""Where the lines of an announced file come from.

Loaders receive paths as data. Three sources answer "the lines of these paths":

- ``ShelvedLines``: landed lines stored once on shelves, chosen by the file's path. A
  micro-batch reads only the shelves of the files it names, however many have landed.
- ``TableLines``: any table of (path, line_no, line) rows, joined to the paths. It reads
  the whole table, which suits one run over all announced files.
- ``FolderLines``: the files themselves. A micro-batch's distinct paths reach the
  driver, which opens the files' folders many at a time, so bound a micro-batch
  with the notice source's rate limit; Spark then reads just those files. A run over
  all announced files joins ``folder_lines`` instead, and no path reaches the driver.

Files are read split by split in parallel, so one very large file spreads over many
tasks, and lines are numbered exactly from 1 from per-split counts. Paths that name no
file add nothing.

All return (message_id, path, line_no, line): one copy of a file's lines per
message naming it, so a file announced twice loads twice.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kahu.sources.tables import broadcast_if_small, current_version, replace_table

LINE_COLUMNS = ("path", "line_no", "line")


class TableLines:
    def __init__(self, lines: DataFrame):
        self.lines = lines.select(*LINE_COLUMNS)

    def for_paths(self, paths: DataFrame) -> DataFrame:
        """``paths``: (message_id, path)."""
        return self.lines.join(broadcast_if_small(paths), "path").select("message_id", *LINE_COLUMNS)


# Shelves of a table of lines; a hundred files of a micro-batch then touch a tenth of a large table at most.
SHELVES = 1024
# Lines of one file on one shelf that a task writes.
LINES_TOGETHER = 5_000_000


class ShelvedLines:
    """Landed lines in a managed table partitioned by shelf, a hash of the path.

    The number of shelves belongs to the table: read it with the one it was stored with.
    """

    def __init__(self, spark: SparkSession, table: str, shelves: int = SHELVES):
        self.spark, self.table, self.shelves = spark, table, shelves

    def _shelf(self) -> F.Column:
        return F.pmod(F.xxhash64("path"), F.lit(self.shelves)).cast("int")

    def stored(self) -> bool:
        return current_version(self.spark, self.table) is not None

    def store(self, lines: DataFrame) -> None:
        """Replace the stored lines; a very large file is written by several tasks."""
        placed = lines.select(*LINE_COLUMNS, self._shelf().alias("shelf"))
        dealt = placed.repartition("shelf", F.floor(F.col("line_no") / LINES_TOGETHER)).sortWithinPartitions("shelf", "path", "line_no")
        replace_table(dealt, self.table, "shelf")

    def for_paths(self, paths: DataFrame) -> DataFrame:
        """``paths``: (message_id, path). Only shelf numbers reach the driver."""
        named = [r.shelf for r in paths.filter("path IS NOT NULL").select(self._shelf().alias("shelf")).distinct().collect()]
        schema = "path string, line_no bigint, line string, shelf int"
        stored = self.spark.read.schema(schema).parquet(current_version(self.spark, self.table))
        return TableLines(stored.filter(F.col("shelf").isin(named))).for_paths(paths)


def numbered_lines(text: DataFrame) -> DataFrame:
    """(_file, line_no, line) of text files as Spark reads them; ``_file`` is the file's escaped address.

    Within a split, lines keep file order and monotonically increasing ids, so a line's
    number is the lines of earlier splits of its file plus its place in its own split.
    """
    placed = text.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = placed.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(broadcast_if_small(offsets), ["_file", "_block"]).select(
        "_file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"), "line"
    )


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of all files under a folder, as a table for ``TableLines``; paths are whole addresses."""
    lines = numbered_lines(spark.read.option("recursiveFileLookup", "true").text(folder))
    # An address comes escaped, but for plus signs.
    return lines.select(F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B"))).alias("path"), "line_no", "line")


# Characters that Spark's reader would take for a pattern.
PATTERN = re.compile(r"([\\{}\[\]*?])")
# File system calls made at a time.
CALLS = 32


class FolderLines:
    def __init__(self, spark: SparkSession):
        self.spark = spark

    def _address(self, path: str) -> str | None:
        """The file's address as Spark reports it for each row, or None if there is no such file."""
        make_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hpath = make_path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath) or not fs.getFileStatus(hpath).isFile():
            return None
        return make_path(fs.makeQualified(hpath).toString()).toUri().toString()

    def for_paths(self, paths: DataFrame) -> DataFrame:
        named = [r.path for r in paths.select("path").distinct().filter(F.col("path").isNotNull()).toLocalIterator()]
        with ThreadPoolExecutor(CALLS) as pool:
            found = {address: path for path, address in zip(named, pool.map(self._address, named), strict=True) if address}
        if not found:
            return self.spark.createDataFrame([], "message_id bigint, path string, line_no bigint, line string")
        names = self.spark.createDataFrame(list(found.items()), "_file string, path string")
        numbered = numbered_lines(self.spark.read.text([PATTERN.sub(r"\\\1", path) for path in found.values()]))
        named = numbered.join(names, "_file").select("path", "line_no", "line")
        return named.join(paths, "path").select("message_id", "path", "line_no", "line")
