"""Connected components of a graph given as links between numbered nodes.

Alternates two steps until the links stop changing: every node hands its
neighbours with larger numbers to its smallest neighbour, then joins all its
smaller neighbours to the smallest. What remains links each node to the smallest
of its component. The number of rounds grows with the logarithm of the longest
path and the number of links never grows.

Smallest neighbours come from aggregations that combine before they shuffle, and
are joined back to the links, so a node with very many neighbours is never
gathered in one task: adaptive execution splits its rows in the join. Each round
is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.workspace import fresh_dir


def _smallest(links: DataFrame, node: str, other: str) -> DataFrame:
    return links.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another one.

    ``links`` has two bigint columns, in either direction; the component is the
    smallest node. Null ends and links from a node to itself say nothing.
    """
    spark = links.sparkSession
    a, b = links.columns
    ends = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    folder, seen, at = fresh_dir(spark, "components"), None, 0
    while True:
        path = f"{folder}/{at}"
        ends.distinct().write.parquet(path)
        ends = spark.read.schema("high bigint, low bigint").parquet(path)
        state = ends.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum("low")).first()
        if state == seen:
            return ends.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                ends.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen, at = state, at + 1
        # A node's smallest neighbour, itself included, takes over its larger neighbours.
        least = _smallest(
            ends.select(F.col("high").alias("node"), "low").unionByName(ends.select(F.col("low").alias("node"), "low")), "node", "low"
        )
        larger = ends.join(least, ends["low"] == least["node"]).select("high", F.col("least").alias("low"))
        # A node's smaller neighbours all join the smallest of them.
        least = _smallest(larger, "high", "low")
        joined = larger.join(least, larger["high"] == least["node"]).select(F.col("low").alias("high"), F.col("least").alias("low"))
        ends = joined.filter(F.col("high") != F.col("low")).unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
