"""One spelling for each text value of the crash table, whichever feed loaded it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kahu.functions.numbers import strip_white_space
from kahu.schemas import CRASH_COLUMN_NAMES, CRASH_COLUMNS
from kahu.sources.tables import broadcast_if_small, write_stage

TEXT_COLUMNS = [name for name, kind in CRASH_COLUMNS if kind == "string"]


def stripped(name: str) -> Column:
    """The value without surrounding white space; NULL if nothing is left."""
    return F.nullif(strip_white_space(F.col(name)), F.lit(""))


def spellings(crash: DataFrame) -> DataFrame:
    """Every stored text value: column_name, old_value, rows, and the new_value that it gets.

    Values of one column that differ only in case and surrounding white space get the
    spelling that most rows have once stripped; ties go to the first in code-point order.
    """
    values = crash.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value")) for c in TEXT_COLUMNS])).alias("v"))
    counted = values.filter("v.old_value IS NOT NULL").groupBy("v.column_name", "v.old_value").agg(F.count(F.lit(1)).alias("rows"))
    stored = write_stage(counted.withColumn("value", stripped("old_value")), "stored-spellings")
    found = stored.filter("value IS NOT NULL").groupBy("column_name", "value").agg(F.sum("rows").alias("rows"))
    folded = found.groupBy("column_name", F.lower("value").alias("folded")).agg(F.min(F.struct(-F.col("rows"), "value"))["value"].alias("new_value"))
    with_new = stored.withColumn("folded", F.lower("value")).join(folded, ["column_name", "folded"], "left")
    return write_stage(with_new.select("column_name", "old_value", "value", "new_value", "rows"), "spellings")


def standardize(crash: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The crash table with one spelling per value, and what was replaced.

    Only columns that hold padded or blank values are stripped, which needs no lookup. Values
    that have several spellings after that are few, so only columns with such values are
    joined, and only with those.
    """
    known = spellings(crash)
    padded = {r[0] for r in known.filter("value IS NULL OR old_value != value").select("column_name").distinct().collect()}
    variants = known.filter("value != new_value").select("column_name", "value", "new_value").distinct()
    out = crash.select(*[stripped(c).alias(c) if c in padded else F.col(c) for c in CRASH_COLUMN_NAMES])
    for name in sorted(r[0] for r in variants.select("column_name").distinct().collect()):
        own = variants.filter(F.col("column_name") == name).select(F.col("value").alias(name), F.col("new_value").alias("_new"))
        joined = out.join(broadcast_if_small(own), name, "left")
        out = joined.withColumn(name, F.coalesce("_new", name)).drop("_new")
    replaced = known.filter("new_value IS NULL OR old_value != new_value").select("column_name", "old_value", "new_value", "rows")
    return out.select(*CRASH_COLUMN_NAMES), replaced
