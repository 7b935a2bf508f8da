"""The landed lines of a data folder, stored for jobs that need the lines of named files only."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kahu.sources.lines import ShelvedLines
from kahu.sources.tables import read_table, table_path
from kahu.workspace import input_fingerprint, workspace

# A data folder holds one period's files, so fewer shelves than for a table of all that ever landed.
SHELVES = 64


def landed_lines(spark: SparkSession, data_dir: str, name: str) -> ShelvedLines:
    """The lines of one table by file, stored once per snapshot of that table."""
    folder = workspace(spark, "landed-lines", name, input_fingerprint(spark, table_path(data_dir, name)))
    lines = ShelvedLines(spark, folder, SHELVES)
    if not lines.stored():
        lines.store(read_table(spark, data_dir, name))
    return lines
