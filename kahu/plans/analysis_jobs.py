"""Runnable data-quality, approximate, road-network and restaurant jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kahu.functions.numbers import WS
from kahu.functions.severity import DERIVED_SEVERITY_SQL
from kahu.operators import approx as AP
from kahu.operators import conditions as CO
from kahu.operators import ingest as I
from kahu.operators import lateness as late
from kahu.operators import quality as Q
from kahu.operators import restaurants as RS
from kahu.operators import road_graph as G
from kahu.operators import spelling as SP
from kahu.plans.ingest_jobs import managed_path
from kahu.plans.star_jobs import current_star, read_crashes
from kahu.schemas import CRASH_COLUMNS, CRASH_SCHEMA, STAR_KEYS
from kahu.sources.tables import VersionedTable, read_table, replace_table, spread, table_path
from kahu.streaming import loaders as LD
from kahu.streaming.io import stream_table
from kahu.workspace import fresh_dir


def duplicate_crash_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash rows occurring more than once (all 42 columns equal), with their copies."""
    return Q.duplicate_rows(read_crashes(spark, data_dir))


def crash_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash column: rows, NULLs, distinct values, empty and padded strings."""
    return Q.column_profile(read_crashes(spark, data_dir))


def raw_vs_derived_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw severity text against the label derived from injury counts, over all rows."""
    return Q.raw_vs_derived(read_crashes(spark, data_dir))


def severity_by_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per region and label, region subtotals and the grand total."""
    return Q.severity_rollup(read_crashes(spark, data_dir))


def road_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every road with the smallest road of its crossing network and the network's size."""
    return G.road_network_components(read_crashes(spark, data_dir).select("crashlocation1", "crashlocation2"))


def approx_distinct_locations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct roads with crashes per year (HyperLogLog++, 1% deviation)."""
    return AP.distinct_roads_per_year(current_star(spark, data_dir))


def approx_location_crash_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads, busiest road, and approximate median, 90th and 99th percentile of crashes per road."""
    return AP.road_crash_quantiles(current_star(spark, data_dir))


def sampled_severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity distribution estimated from a 10% Bernoulli sample of facts."""
    return AP.sampled_severity(current_star(spark, data_dir))


def approx_heavy_fatal_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads holding at least 2% of all fatal crashes, with their counts."""
    return AP.heavy_fatal_roads(current_star(spark, data_dir))


def _restaurant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_restaurant_lines(spread(read_table(spark, data_dir, "restaurant_csv_lines")))


def restaurant_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per restaurant, the latest file winning, merged in as lines stream in."""

    run = fresh_dir(spark, "restaurant-current")
    LD.merge_restaurant_snapshots(
        spark,
        stream_table(spark, table_path(data_dir, "restaurant_csv_lines")),
        lambda: read_table(spark, data_dir, "landed_files"),
        f"{run}/current",
        f"{run}/checkpoint",
    )
    return RS.as_snapshot(LD.current_restaurants(spark, f"{run}/current"))


def restaurant_rating_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: current restaurants, mean rating, total votes, mean cost for two."""
    timed = RS.with_file_time(_restaurant_records(spark, data_dir), read_table(spark, data_dir, "landed_files"))
    return RS.rating_by_location(RS.latest_per_restaurant(timed))


def restaurant_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid restaurant rows and distinct restaurants per ingestion date text."""
    return RS.daily_counts(_restaurant_records(spark, data_dir))


def restaurant_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restaurant, the periods in which its listing stayed the same, merged in as lines stream in."""
    run = fresh_dir(spark, "restaurant-history")
    LD.merge_restaurant_history(
        spark,
        stream_table(spark, table_path(data_dir, "restaurant_csv_lines")),
        lambda: read_table(spark, data_dir, "landed_files"),
        f"{run}/history",
        f"{run}/checkpoint",
    )
    return VersionedTable(spark, f"{run}/history/periods", RS.PERIOD_SCHEMA).read()


def late_message_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages arrive how far behind newer ones, and how many any wait would miss."""
    return late.late_message_lag(read_table(spark, data_dir, "crash_messages"), read_table(spark, data_dir, "crash_deliveries"))


def crashes_missing_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes that no report sees, per set of missing star keys."""
    return CO.missing_from_star(read_crashes(spark, data_dir))


def fatal_condition_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common combinations of weather, light and road conditions, and how fatal crashes are under them."""
    return CO.fatal_combinations(read_crashes(spark, data_dir))


def standardize_crash_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash table rewritten with one spelling per text value; what was replaced goes to a table beside it."""
    rewritten, replaced = SP.standardize(read_crashes(spark, data_dir))
    replace_table(replaced, managed_path(spark, data_dir, "replaced_spellings"))
    return spark.read.schema(CRASH_SCHEMA).parquet(replace_table(rewritten, managed_path(spark, data_dir, "crash_standardized")))


def restaurant_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and landed snapshot: snapshot day, restaurants and mean rating."""
    timed = RS.with_file_time(_restaurant_records(spark, data_dir), read_table(spark, data_dir, "landed_files"))
    return RS.rating_trend(timed).select("location_id", "path", "snapshot_day", "restaurants", "avg_rate")


# ---- reference SQL (DuckDB, over a view per landed table) -------------------

_NAMES = [n for n, _ in CRASH_COLUMNS]
_KEY_LIST = ", ".join(_NAMES)

DUPLICATE_CRASH_RECORDS_SQL = f"""
SELECT {_KEY_LIST}, count(*) AS copies FROM crash_records GROUP BY ALL HAVING count(*) > 1
"""


def _profile_select(name: str, type_name: str) -> str:
    value = f"(CASE WHEN {name} = 0 THEN 0.0 ELSE {name} END)" if type_name == "double" else name
    text = type_name == "string"
    empty = f"count(*) FILTER (WHERE {name} = '')" if text else "CAST(NULL AS BIGINT)"
    padded = (
        f"count(*) FILTER (WHERE {name} <> '' AND regexp_matches({name}, '^{WS}|{WS}$'))" if text else "CAST(NULL AS BIGINT)"
    )
    return (
        f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS null_values, "
        f"count(DISTINCT {value}) AS distinct_values, {empty} AS empty_strings, {padded} AS padded_strings "
        f"FROM crash_records"
    )


CRASH_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(n, t) for n, t in CRASH_COLUMNS)

RAW_VS_DERIVED_SEVERITY_SQL = f"""
SELECT crashseverity,
       {DERIVED_SEVERITY_SQL} AS derived_crashseverity,
       count(*) AS crashes
FROM crash_records GROUP BY 1, 2
"""

SEVERITY_BY_REGION_ROLLUP_SQL = f"""
WITH l AS (
  SELECT region, {DERIVED_SEVERITY_SQL} AS crashseverity
  FROM crash_records
)
SELECT CASE grouping(region, crashseverity) WHEN 0 THEN 'region_label' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       region, crashseverity, count(*) AS crashes
FROM l GROUP BY ROLLUP (region, crashseverity)
"""


_MISSING = ", ".join(f"CASE WHEN {k} IS NULL THEN '{k}' END" for k in STAR_KEYS)

CRASHES_MISSING_FROM_STAR_SQL = f"""
WITH k AS (SELECT concat_ws(',', {_MISSING}) AS missing_keys, fatalcount FROM crash_records)
SELECT missing_keys, count(*) AS crashes, count(*) FILTER (WHERE fatalcount > 0) AS fatal_crashes,
       count(*) / (SELECT count(*) FROM k) AS share_of_crashes
FROM k WHERE missing_keys <> '' GROUP BY missing_keys
"""

_CONDITIONS = ", ".join(CO.CONDITIONS)

FATAL_CONDITION_COMBINATIONS_SQL = f"""
WITH f AS (SELECT {_CONDITIONS}, coalesce(fatalcount > 0, false) AS fatal FROM crash_records WHERE {" AND ".join(f"{k} IS NOT NULL" for k in STAR_KEYS)}),
c AS (SELECT {_CONDITIONS}, count(*) AS crashes, count(*) FILTER (WHERE fatal) AS fatal_crashes, grouping({_CONDITIONS}) AS open
      FROM f GROUP BY CUBE ({_CONDITIONS}))
SELECT {_CONDITIONS}, crashes, fatal_crashes, fatal_crashes / crashes AS fatal_share,
       fatal_crashes / crashes / nullif((SELECT avg(fatal::INT) FROM f), 0) AS lift
FROM c WHERE open < 127 AND crashes * 100 >= (SELECT count(*) FROM f)
"""

LATE_MESSAGE_LAG_SQL = """
WITH m AS (SELECT message_id, min(publish_time) AS published, min(received_time) AS received
           FROM crash_messages JOIN crash_deliveries USING (message_id) GROUP BY message_id),
l AS (SELECT epoch_us(max(published) OVER (ORDER BY received RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
             - epoch_us(published) AS lag FROM m),
d AS (SELECT (lag + 59999999) // 60000000 AS delay_minutes, count(*) AS late_messages FROM l WHERE lag > 0 GROUP BY 1)
SELECT delay_minutes, late_messages, still_late, still_late / (SELECT count(*) FROM m) AS still_late_share
FROM (SELECT *, coalesce(sum(late_messages) OVER (ORDER BY delay_minutes DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS still_late FROM d)
"""


def _one_spelling(name: str) -> str:
    return (
        f"{name}_new AS (SELECT lower(v) AS folded, arg_min(v, (-n, v)) AS best FROM "
        f"(SELECT {name} AS v, count(*) AS n FROM s WHERE {name} IS NOT NULL GROUP BY {name}) GROUP BY 1)"
    )


_STRIPPED = ", ".join(f"nullif(regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g'), '') AS {c}" for c in SP.TEXT_COLUMNS)

STANDARDIZE_CRASH_TEXT_SQL = f"""
WITH s AS (SELECT * REPLACE ({_STRIPPED}) FROM crash_records),
{", ".join(_one_spelling(c) for c in SP.TEXT_COLUMNS)}
SELECT {", ".join(f"{n}_new.best AS {n}" if n in SP.TEXT_COLUMNS else f"s.{n}" for n in _NAMES)}
FROM s {" ".join(f"LEFT JOIN {c}_new ON lower(s.{c}) = {c}_new.folded" for c in SP.TEXT_COLUMNS)}
"""
