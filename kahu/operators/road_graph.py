"""Road networks: connected components of the road-crossing graph.

Nodes are the distinct non-empty road names (``crashlocation1`` and
``crashlocation2``, exact text); every intersection crash joins its two roads.
Each road is labelled with the smallest road name (code-point order) of its
component.

Roads are numbered in name order first, so the search for components shuffles
numbers and not names, and the smallest number is the smallest name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.operators.components import connected_components
from kahu.operators.dimension import number_tuples
from kahu.sources.tables import write_stage


def road_crossings(crash: DataFrame) -> DataFrame:
    """Distinct pairs (x, y) of different roads that cross, smaller name first."""
    x, y = F.col("crashlocation1"), F.col("crashlocation2")
    return crash.filter((x != "") & (y != "") & (x != y)).select(F.least(x, y).alias("x"), F.greatest(x, y).alias("y")).distinct()


def road_names(crash: DataFrame) -> DataFrame:
    names = crash.select(F.explode(F.array("crashlocation1", "crashlocation2")).alias("road"))
    return names.filter(F.col("road") != "").distinct()


def road_network_components(crash: DataFrame) -> DataFrame:
    """Every road with its component (smallest member) and the component's size.

    Component sizes are counted before they are joined back, and adaptive execution
    splits the rows of a component that holds most roads.
    """
    roads = write_stage(number_tuples(road_names(crash), ["road"], "id"), "road-numbers")
    first, second = roads.toDF("a", "x"), roads.toDF("b", "y")
    links = road_crossings(crash).join(first, "x").join(second, "y").select("a", "b")
    found = write_stage(connected_components(links).toDF("id", "component_id"), "road-components")
    labelled = roads.join(found, "id", "left").select("road", F.coalesce("component_id", "id").alias("component_id"))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    named = sizes.join(roads.toDF("component_id", "component"), "component_id")
    return labelled.join(named, "component_id").select("road", "component", "component_size")
