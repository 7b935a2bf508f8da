"""Dense surrogate ids for distinct key tuples, computed without a global sort.

A single ``row_number()`` over an unpartitioned window moves every tuple into
one task, which breaks once a dimension grows with the data (road and
cross-road pairs do). Instead the distinct tuples are range-partitioned on the
key, numbered locally inside each partition, and shifted by the running total
of the partitions before them. Only the per-partition counts (one row per
partition, bounded by the partition count) meet in one place; they are
broadcast back.

Tuples are numbered in ascending key order, NULL first, earlier columns first,
with text in code-point order, so a rebuild from the same snapshot gives the
same ids and incremental numbering can continue after the current maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kahu.workspace import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def key_order(keys: list[str]) -> list:
    return [F.col(k).asc_nulls_first() for k in keys]


def number_tuples(tuples: DataFrame, keys: list[str], id_col: str, start: int = 1, carry: tuple[str, ...] = ()) -> DataFrame:
    """Number already-distinct key tuples densely in ascending key order.

    Ids run from ``start`` with no gaps; ``carry`` columns ride along. The
    range partitioning and local numbering are frozen with a reliable
    checkpoint, so a recomputed task cannot see a different split.
    """
    checkpoint_root(tuples.sparkSession)
    order = key_order(keys)
    ranged = tuples.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = ranged.select(
        *keys,
        *carry,
        F.shiftright(mid, _LOCAL_BITS).alias("_part"),
        (mid.bitwiseAND((1 << _LOCAL_BITS) - 1) + 1).alias("_local"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.max("_local").alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint").alias(id_col), *keys, *carry
    )


ROWS = "_rows"


def dimension(df: DataFrame, keys: list[str], id_col: str, count_rows: bool = False) -> DataFrame:
    """One row per distinct key tuple (NULLs are values), with a dense id from 1.

    With ``count_rows`` the tuples come from a counting aggregation instead of
    ``distinct`` (the same shuffle) and each carries its row count in ``_rows``.
    """
    if not count_rows:
        return number_tuples(df.select(*keys).distinct(), keys, id_col)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS))
    return number_tuples(counted, keys, id_col, carry=(ROWS,))
