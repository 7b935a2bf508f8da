"""Running totals over long sequences, without one task per sequence.

A window over a whole file, or over all messages, is one task's work however large the
cluster is. Here a sequence is cut into blocks of its order. Each block is scanned by itself,
and a window over one row per block gives what lies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AGGREGATES = {
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
}


def running(rows: DataFrame, by: list[str], order: str, block: Column, totals: dict[str, tuple[str, Column]], backwards: bool = False) -> DataFrame:
    """``rows`` with totals over the rows before each one, or after it with ``backwards``.

    ``order`` is a whole-number column; rows equal in it don't count for each other.
    ``block`` must not fall where ``order`` rises. ``totals`` maps each new column to
    'max', 'min' or 'sum' and what to take it of.
    """

    def along(name: str) -> Column:
        return F.col(name).desc() if backwards else F.col(name).asc()

    cut = rows.withColumn("_block", block)
    per_block = cut.groupBy(*by, "_block").agg(*[AGGREGATES[kind][0](value).alias(f"_{name}") for name, (kind, value) in totals.items()])
    earlier = Window.partitionBy(*by).orderBy(along("_block")).rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select(*by, "_block", *[AGGREGATES[kind][0](f"_{name}").over(earlier).alias(f"_{name}") for name, (kind, _) in totals.items()])
    own = Window.partitionBy(*by, "_block").orderBy(along(order)).rangeBetween(Window.unboundedPreceding, -1)
    scanned = cut.select("*", *[AGGREGATES[kind][0](value).over(own).alias(name) for name, (kind, value) in totals.items()])
    joined = scanned.join(before, [*by, "_block"])
    return joined.select(*rows.columns, *[AGGREGATES[kind][1](F.col(name), F.col(f"_{name}")).alias(name) for name, (kind, _) in totals.items()])
