"""Fixed record layouts.

Schemas are bound by position: a CSV header never reorders columns and nothing
is inferred. One ``StructType`` drives parsing, validation and writing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 crash columns in file order, with their types.
CRASH_COLUMNS: list[tuple[str, str]] = [
    ("bicycle", "bigint"),
    ("bridge", "bigint"),
    ("bus", "bigint"),
    ("carstationwagon", "bigint"),
    ("crashdirectiondescription", "string"),
    ("crashlocation1", "string"),
    ("crashlocation2", "string"),
    ("crashseverity", "string"),
    ("crashshdescription", "string"),
    ("crashyear", "bigint"),
    ("debris", "bigint"),
    ("directionroledescription", "string"),
    ("fatalcount", "bigint"),
    ("flathill", "string"),
    ("light", "string"),
    ("minorinjurycount", "bigint"),
    ("moped", "bigint"),
    ("motorcycle", "bigint"),
    ("numberoflanes", "bigint"),
    ("objectthrownordropped", "bigint"),
    ("othervehicletype", "bigint"),
    ("parkedvehicle", "bigint"),
    ("region", "string"),
    ("roadcharacter", "string"),
    ("roadlane", "string"),
    ("roadsurface", "string"),
    ("roadworks", "bigint"),
    ("schoolbus", "bigint"),
    ("seriousinjurycount", "bigint"),
    ("speedlimit", "bigint"),
    ("strayanimal", "bigint"),
    ("streetlight", "string"),
    ("trafficcontrol", "string"),
    ("unknownvehicletype", "bigint"),
    ("waterriver", "bigint"),
    ("weathera", "string"),
    ("crashfinancialstartyear", "bigint"),
    ("directionindex", "double"),
    ("urbanindex", "double"),
    ("streetlightindex", "double"),
    ("speedcategory", "string"),
    ("anyinjury", "bigint"),
]

# Restaurant snapshot records in file order.
RESTAURANT_COLUMNS: list[tuple[str, str]] = [
    ("restaurant_id", "bigint"),
    ("location_id", "bigint"),
    ("cuisine_id", "bigint"),
    ("rate", "double"),
    ("votes", "bigint"),
    ("approx_cost_for_two", "bigint"),
    ("ingestion_date", "string"),
]

_SPARK_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """All-nullable ``StructType`` for a positional column list."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in columns])


CRASH_SCHEMA = struct_of(CRASH_COLUMNS)
RESTAURANT_SCHEMA = struct_of(RESTAURANT_COLUMNS)
CRASH_COLUMN_NAMES = [n for n, _ in CRASH_COLUMNS]

# Star schema: each dimension's id column and natural key, in key order.
DIMENSIONS: dict[str, tuple[str, list[str]]] = {
    "dim_date": ("date_id", ["crashyear", "crashfinancialstartyear"]),
    "dim_location": ("location_id", ["crashlocation1", "crashlocation2"]),
    "dim_weather": ("weather_id", ["weathera", "light"]),
    "dim_vehicle": ("vehicle_id", ["bus", "carstationwagon", "motorcycle", "othervehicletype"]),
    "dim_road": (
        "road_id",
        ["speedlimit", "roadsurface", "roadcharacter", "roadworks", "trafficcontrol"],
    ),
}

# The fifteen natural-key columns a crash needs to join every dimension.
STAR_KEYS: list[str] = [k for _, keys in DIMENSIONS.values() for k in keys]

MEASURES = ["fatalcount", "seriousinjurycount", "minorinjurycount", "anyinjury"]
FACT_IDS = [idc for idc, _ in DIMENSIONS.values()]
FACT_COLUMNS = FACT_IDS + MEASURES

FACT_SCHEMA = struct_of([(c, "bigint") for c in FACT_COLUMNS])
