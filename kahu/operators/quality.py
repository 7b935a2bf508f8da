"""Data-quality summaries over the raw crash table (all rows, not only facts).

- ``duplicate_rows``: groups of identical crash rows (NULL equals NULL, NaN
  equals NaN), to size double loads; crash rows have no key, so this is the
  only notion of a copy.
- ``column_profile``: per column, NULLs, distinct values, and for text columns
  empty and padded values. All 42 columns are profiled in one pass: the table
  is unpivoted to (column, value) pairs and aggregated twice, so there is one
  shuffle of distinct pairs instead of 42 distinct-count expansions.
- ``raw_vs_derived``: the raw severity text against the label derived from
  the injury counts.
- ``severity_rollup``: crashes per region and label with region subtotals and
  a grand total, from one grouping-sets aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.functions.numbers import WS
from kahu.functions.severity import derived_severity
from kahu.schemas import CRASH_COLUMNS
from kahu.sources.tables import BROADCAST_BYTES, measured_bytes, write_stage


def _row_hash():
    """A 64-bit hash of the whole row; NaN and -0.0 are normalized, NULLs marked."""
    parts = []
    for name, type_name in CRASH_COLUMNS:
        col = F.col(name)
        if type_name == "double":
            col = F.when(F.isnan(col), F.lit(float("nan"))).when(col == 0, F.lit(0.0)).otherwise(col)
        parts.extend([col, col.isNull()])
    return F.xxhash64(*parts)


def duplicate_rows(crash: DataFrame) -> DataFrame:
    """Groups of identical rows with more than one copy.

    Rows are first counted by a 64-bit hash, so the shuffle carries one small
    row per distinct hash and task; only rows whose hash occurs more than once
    are then grouped on all 42 columns, which settles any hash collision
    exactly. The repeated hashes are written first: when small they are broadcast,
    and no other row is shuffled. When there are too many, all rows are grouped at
    once, which moves them no more often than a join would.
    """
    names = [n for n, _ in CRASH_COLUMNS]
    hashed = crash.select(*names, _row_hash().alias("_h"))
    counted = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c"))
    repeated = write_stage(counted.filter(F.col("_c") > 1).select("_h"), "repeated-hashes")
    few = measured_bytes(repeated) <= BROADCAST_BYTES
    candidates = hashed.join(F.broadcast(repeated), "_h", "left_semi") if few else hashed
    grouped = candidates.groupBy(*names).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") > 1)


def _as_text(name: str, type_name: str):
    col = F.col(name)
    if type_name == "double":
        # -0.0 and 0.0 are one value; NaN renders as one text.
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


PADDED_PATTERN = f"^{WS}|{WS}\\z"


def column_profile(crash: DataFrame) -> DataFrame:
    order = {n: i for i, (n, _) in enumerate(CRASH_COLUMNS)}
    texts = crash.select(*[_as_text(n, t).alias(n) for n, t in CRASH_COLUMNS])
    pairs = texts.unpivot([], [n for n, _ in CRASH_COLUMNS], "column_name", "value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    is_text = F.col("column_name").isin(*[n for n, t in CRASH_COLUMNS if t == "string"])
    value = F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.when(value.isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_values"),
        F.count(value).cast("bigint").alias("distinct_values"),
        F.sum(F.when(value == "", F.col("_n")).otherwise(0)).cast("bigint").alias("_empty"),
        F.sum(F.when((value != "") & value.rlike(PADDED_PATTERN), F.col("_n")).otherwise(0)).cast("bigint").alias("_padded"),
    )
    # The schema's own column list, so an empty table still gets a row per column.
    columns = crash.sparkSession.createDataFrame([(n, i) for n, i in order.items()], "column_name string, _pos int")
    zero = F.lit(0).cast("bigint")
    whole = columns.join(F.broadcast(profile), "column_name", "left")
    return whole.select(
        "column_name",
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("null_values", zero).alias("null_values"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        F.when(is_text, F.coalesce("_empty", zero)).alias("empty_strings"),
        F.when(is_text, F.coalesce("_padded", zero)).alias("padded_strings"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def raw_vs_derived(crash: DataFrame) -> DataFrame:
    return crash.groupBy("crashseverity", derived_severity().alias("derived_crashseverity")).agg(
        F.count(F.lit(1)).alias("crashes")
    )


def severity_rollup(crash: DataFrame) -> DataFrame:
    """Three levels from one pass: (region, label) counts are computed once over the
    crash table, and the region subtotals and the grand total are summed from that
    small result. The grand total is a global aggregate, so it is present (as 0)
    even for an empty table and every level sums to the row count."""
    pairs = crash.groupBy("region", derived_severity().alias("crashseverity")).agg(F.count(F.lit(1)).alias("crashes"))
    region_label = pairs.select(F.lit("region_label").alias("level"), "region", "crashseverity", "crashes")
    regions = pairs.groupBy("region").agg(F.sum("crashes").cast("bigint").alias("crashes")).select(
        F.lit("region").alias("level"), "region", F.lit(None).cast("string").alias("crashseverity"), "crashes"
    )
    total = pairs.agg(F.coalesce(F.sum("crashes"), F.lit(0)).cast("bigint").alias("crashes")).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("crashseverity"),
        "crashes",
    )
    return region_label.unionByName(regions).unionByName(total)
