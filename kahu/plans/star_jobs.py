"""Runnable star-schema jobs over a data folder holding ``crash_records``.

``current_star`` keeps one written star per snapshot of the crash table, keyed
by the table's files, sizes and modification times: reports reuse it until the
crash table changes, like a materialized view. The ``dim_*``,
``build_star_schema`` and ``build_training_data`` jobs always rebuild and
replace their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kahu.functions.severity import DERIVED_SEVERITY_SQL
from kahu.operators import star as S
from kahu.schemas import DIMENSIONS
from kahu.sources.tables import table_path
from kahu.workspace import fresh_dir, input_fingerprint, workspace


def star_root(spark: SparkSession, data_dir: str) -> str:
    return workspace(spark, "star", input_fingerprint(spark, table_path(data_dir, "crash_records")))


def read_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "crash_records"))


def current_star(spark: SparkSession, data_dir: str) -> S.Star:
    """The written star for the crash table's current snapshot, built if missing."""
    star = S.Star(spark, star_root(spark, data_dir))
    if not star.complete():
        S.write_star(spark, read_crashes(spark, data_dir), star.root)
    return star


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild five dimensions and the fact table from one crash snapshot; return the facts."""
    star = S.write_star(spark, read_crashes(spark, data_dir), star_root(spark, data_dir))
    return star.fact()


def _dimension_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    star = S.Star(spark, star_root(spark, data_dir))
    S.replace_table(S.build_dimension(read_crashes(spark, data_dir), name), star.path(name))
    id_col, keys = DIMENSIONS[name]
    return star.dim(name).select(id_col, *keys)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (crashyear, crashfinancialstartyear) pairs with a NULL-free crash year, numbered."""
    return _dimension_job(spark, data_dir, "dim_date")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct road and cross-road pairs, NULLs included, with a dense id."""
    return _dimension_job(spark, data_dir, "dim_location")


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weather and light pairs, NULLs included, with a dense id."""
    return _dimension_job(spark, data_dir, "dim_weather")


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct combinations of bus, car, motorcycle and other-vehicle counts."""
    return _dimension_job(spark, data_dir, "dim_vehicle")


def dim_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct combinations of speed limit, surface, character, roadworks, control."""
    return _dimension_job(spark, data_dir, "dim_road")


def fact_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joinable crashes with five surrogate ids and four injury measures; replaces the fact table.

    The dimensions of the same snapshot are reused (their ids are a function of
    the snapshot), and the fact table is rebuilt against them.
    """
    star = current_star(spark, data_dir)
    dims = {name: star.dim(name) for name in DIMENSIONS}
    paths = {name: star.version(name) for name in DIMENSIONS}
    fact = S.build_fact(spark, read_crashes(spark, data_dir), dims, paths, star.rows_per_id())
    S.write_fact_batch(fact, star, S.FULL_BUILD, whole=True)
    return star.fact()


def fact_date_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ten facts with their crash and financial years."""
    star = current_star(spark, data_dir)
    cols = ["fatalcount", "seriousinjurycount", "minorinjurycount", "crashyear", "crashfinancialstartyear"]
    return star.fact().limit(n).join(star.dim("dim_date"), "date_id").select(*cols)


def build_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact labelled with its derived severity, written as the training table."""
    return S.write_training_data(current_star(spark, data_dir))


# Stand-in split for the incremental refresh: crashes before this year form the
# existing star, the rest arrive as a new batch.
REFRESH_SPLIT_YEAR = 2020


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star from older crashes, merge the newer ones in, return dim_location.

    Existing ids never change; tuples first seen in the batch get ids after the
    current maximum, in ascending key order.
    """
    crashes = read_crashes(spark, data_dir)
    old = crashes.filter(F.col("crashyear").isNull() | (F.col("crashyear") < REFRESH_SPLIT_YEAR))
    new = crashes.filter(F.col("crashyear") >= REFRESH_SPLIT_YEAR)
    star = S.write_star(spark, old, fresh_dir(spark, "star-refresh"))
    S.refresh_star(spark, star, new, batch_id=f"from-{REFRESH_SPLIT_YEAR}")
    return star.dim("dim_location").select("location_id", "crashlocation1", "crashlocation2")


def dimension_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: how many ids a full rebuild would renumber against incremental refresh.

    The incremental star numbers older crashes first and merges newer ones after
    (the same split as ``incremental_star_refresh``); a full rebuild numbers all
    tuples in key order. Tables keyed by surrogate ids stay valid across
    refreshes but not across full rebuilds; ``renumbered`` says by how much.
    Columns: dimension, tuples, new_tuples (first seen in the newer crashes),
    renumbered (tuples whose id differs).
    """
    crashes = read_crashes(spark, data_dir)
    old = crashes.filter(F.col("crashyear").isNull() | (F.col("crashyear") < REFRESH_SPLIT_YEAR))
    new = crashes.filter(F.col("crashyear") >= REFRESH_SPLIT_YEAR)
    star = S.write_star(spark, old, fresh_dir(spark, "star-drift"))
    before = {name: star.dim(name).count() for name in DIMENSIONS}
    S.refresh_star(spark, star, new, batch_id=f"from-{REFRESH_SPLIT_YEAR}")
    parts = []
    for name, (id_col, keys) in DIMENSIONS.items():
        full = S.build_dimension(crashes, name).withColumnRenamed(id_col, "_full")
        incremental = star.dim(name).withColumnRenamed(id_col, "_inc")
        paired = full.join(incremental, S.null_safe_match(full, incremental, keys), "inner")
        parts.append(
            paired.agg(
                F.lit(name).alias("dimension"),
                F.count(F.lit(1)).alias("tuples"),
                (F.count(F.lit(1)) - F.lit(before[name])).alias("new_tuples"),
                F.count(F.when(F.col("_full") != F.col("_inc"), F.lit(1))).alias("renumbered"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- reference SQL (DuckDB, over a view per landed table) -------------------

FACT_ROWS_SQL = f"""
fact_rows AS (
  SELECT * FROM crash_records
  WHERE crashyear IS NOT NULL AND crashfinancialstartyear IS NOT NULL
    AND crashlocation1 IS NOT NULL AND crashlocation2 IS NOT NULL
    AND weathera IS NOT NULL AND light IS NOT NULL
    AND bus IS NOT NULL AND carstationwagon IS NOT NULL AND motorcycle IS NOT NULL
    AND othervehicletype IS NOT NULL AND speedlimit IS NOT NULL AND roadsurface IS NOT NULL
    AND roadcharacter IS NOT NULL AND roadworks IS NOT NULL AND trafficcontrol IS NOT NULL
)"""


def _dimension_sql(name: str, source: str = "crash_records") -> str:
    id_col, keys = DIMENSIONS[name]
    where = " WHERE crashyear IS NOT NULL" if name == "dim_date" else ""
    order = ", ".join(f"{k} ASC NULLS FIRST" for k in keys)
    cols = ", ".join(keys)
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {id_col}, {cols} "
        f"FROM (SELECT DISTINCT {cols} FROM {source}{where}) d"
    )


DIM_DATE_SQL = _dimension_sql("dim_date")
DIM_LOCATION_SQL = _dimension_sql("dim_location")
DIM_WEATHER_SQL = _dimension_sql("dim_weather")
DIM_VEHICLE_SQL = _dimension_sql("dim_vehicle")
DIM_ROAD_SQL = _dimension_sql("dim_road")

FACT_CRASH_SQL = f"""
WITH {FACT_ROWS_SQL},
dd AS ({DIM_DATE_SQL}), dl AS ({DIM_LOCATION_SQL}), dw AS ({DIM_WEATHER_SQL}),
dv AS ({DIM_VEHICLE_SQL}), dr AS ({DIM_ROAD_SQL})
SELECT dd.date_id, dl.location_id, dw.weather_id, dv.vehicle_id, dr.road_id,
       f.fatalcount, f.seriousinjurycount, f.minorinjurycount, f.anyinjury
FROM fact_rows f
JOIN dd ON f.crashyear = dd.crashyear AND f.crashfinancialstartyear = dd.crashfinancialstartyear
JOIN dl ON f.crashlocation1 = dl.crashlocation1 AND f.crashlocation2 = dl.crashlocation2
JOIN dw ON f.weathera = dw.weathera AND f.light = dw.light
JOIN dv ON f.bus = dv.bus AND f.carstationwagon = dv.carstationwagon
       AND f.motorcycle = dv.motorcycle AND f.othervehicletype = dv.othervehicletype
JOIN dr ON f.speedlimit = dr.speedlimit AND f.roadsurface = dr.roadsurface
       AND f.roadcharacter = dr.roadcharacter AND f.roadworks = dr.roadworks
       AND f.trafficcontrol = dr.trafficcontrol
"""

BUILD_STAR_SCHEMA_SQL = FACT_CRASH_SQL

FACT_YEARS_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT fatalcount, seriousinjurycount, minorinjurycount, crashyear, crashfinancialstartyear
FROM fact_rows
"""

BUILD_TRAINING_DATA_SQL = f"""
WITH f AS ({FACT_CRASH_SQL})
SELECT f.*, {DERIVED_SEVERITY_SQL} AS crashseverity
FROM f
"""

INCREMENTAL_STAR_REFRESH_SQL = f"""
WITH old_loc AS (
  {_dimension_sql("dim_location", f"(SELECT * FROM crash_records WHERE crashyear IS NULL OR crashyear < {REFRESH_SPLIT_YEAR})")}
),
new_pairs AS (
  SELECT DISTINCT crashlocation1, crashlocation2 FROM crash_records n
  WHERE crashyear >= {REFRESH_SPLIT_YEAR}
    AND NOT EXISTS (SELECT 1 FROM old_loc o
                    WHERE o.crashlocation1 IS NOT DISTINCT FROM n.crashlocation1
                      AND o.crashlocation2 IS NOT DISTINCT FROM n.crashlocation2)
)
SELECT location_id, crashlocation1, crashlocation2 FROM old_loc
UNION ALL
SELECT CAST((SELECT coalesce(max(location_id), 0) FROM old_loc)
            + row_number() OVER (ORDER BY crashlocation1 NULLS FIRST, crashlocation2 NULLS FIRST) AS BIGINT),
       crashlocation1, crashlocation2
FROM new_pairs
"""


def _drift_sql(name: str) -> str:
    id_col, keys = DIMENSIONS[name]
    cols = ", ".join(keys)
    order = ", ".join(f"{k} NULLS FIRST" for k in keys)
    where = "crashyear IS NOT NULL AND " if name == "dim_date" else ""
    old_src = f"(SELECT * FROM crash_records WHERE crashyear IS NULL OR crashyear < {REFRESH_SPLIT_YEAR})"
    match = " AND ".join(f"f.{k} IS NOT DISTINCT FROM i.{k}" for k in keys)
    return f"""
SELECT * FROM (
  WITH f AS ({_dimension_sql(name)}),
  o AS ({_dimension_sql(name, old_src)}),
  n AS (SELECT DISTINCT {cols} FROM crash_records WHERE {where}crashyear >= {REFRESH_SPLIT_YEAR}
        EXCEPT SELECT {cols} FROM o),
  i AS (SELECT {id_col}, {cols} FROM o
        UNION ALL
        SELECT CAST((SELECT coalesce(max({id_col}), 0) FROM o) + row_number() OVER (ORDER BY {order}) AS BIGINT), {cols} FROM n)
  SELECT '{name}' AS dimension, count(*) AS tuples, (SELECT count(*) FROM n) AS new_tuples,
         count(*) FILTER (WHERE f.{id_col} <> i.{id_col}) AS renumbered
  FROM f JOIN i ON {match}
)"""


DIMENSION_ID_DRIFT_SQL = "\nUNION ALL\n".join(_drift_sql(name) for name in DIMENSIONS)
