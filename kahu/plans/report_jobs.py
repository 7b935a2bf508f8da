"""Runnable crash reports over a data folder holding ``crash_records``.

Each job answers from the written star of the crash table's current snapshot
(built on first use). Reference SQL beside each job states the same result
directly over the crash table, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kahu.functions.severity import DERIVED_SEVERITY_SQL
from kahu.operators import reports as R
from kahu.plans.star_jobs import FACT_ROWS_SQL, current_star

_LABEL = DERIVED_SEVERITY_SQL


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per derived severity label, most first."""
    return R.severity_distribution(current_star(spark, data_dir))


def top_fatal_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five roads with most crashes that killed someone."""
    return R.top_fatal_locations(current_star(spark, data_dir))


def serious_injuries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serious injuries per crash year, in year order."""
    return R.serious_injuries_by_year(current_star(spark, data_dir))


def injury_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fatalities, serious and minor injuries over all facts."""
    return R.injury_totals(current_star(spark, data_dir))


def crashes_by_weather_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per weather and light pair, most first."""
    return R.crashes_by_weather_light(current_star(spark, data_dir))


def night_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes whose light is exactly 'Dark'."""
    return R.night_crashes(current_star(spark, data_dir))


def crashes_by_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per speed limit, most first."""
    return R.crashes_by_speed_limit(current_star(spark, data_dir))


def crashes_by_road_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per road surface, most first."""
    return R.crashes_by_road_surface(current_star(spark, data_dir))


def bus_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes involving at least one bus."""
    return R.bus_crashes(current_star(spark, data_dir))


def vehicle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles involved, by type, over all facts."""
    return R.vehicle_totals(current_star(spark, data_dir))


def top_crash_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten roads with most crashes."""
    return R.top_crash_locations(current_star(spark, data_dir))


def top_serious_injury_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten roads with most crashes causing serious injury."""
    return R.top_serious_injury_locations(current_star(spark, data_dir))


def crashes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per crash year."""
    return R.crashes_by_year(current_star(spark, data_dir))


def crashes_by_financial_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per financial start year."""
    return R.crashes_by_financial_year(current_star(spark, data_dir))


def fatal_crashes_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal crashes per weather condition, most first."""
    return R.fatal_crashes_by_weather(current_star(spark, data_dir))


def serious_injuries_by_road_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serious injuries per road character, most first."""
    return R.serious_injuries_by_road_character(current_star(spark, data_dir))


def avg_injuries_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of killed plus injured people per crash, rows with a NULL count left out."""
    return R.avg_injuries_per_crash(current_star(spark, data_dir))


def roadworks_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of crashes at roadworks (roadworks exactly 1), two decimals."""
    return R.roadworks_percentage(current_star(spark, data_dir))


def fatal_share_by_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of crashes that were fatal, per speed limit."""
    return R.fatal_share_by_speed_limit(current_star(spark, data_dir))


def injury_share_by_weather_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of crashes with any injury, per weather and light pair."""
    return R.injury_share_by_weather_light(current_star(spark, data_dir))


def crashes_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per year and the change from the previous calendar year."""
    return R.crashes_year_over_year(current_star(spark, data_dir))


def top_locations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three roads with most crashes in each crash year."""
    return R.top_locations_per_year(current_star(spark, data_dir))


def rolling_serious_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serious injuries per year and over a three-year trailing window."""
    return R.rolling_serious_injuries(current_star(spark, data_dir))


# ---- reference SQL (DuckDB, over a view per landed table) -------------------

SEVERITY_DISTRIBUTION_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT {_LABEL} AS crashseverity, count(*) AS total_crashes
FROM fact_rows GROUP BY 1 ORDER BY 2 DESC, 1
"""


def _top_locations_sql(where: str, out: str, k: int) -> str:
    return f"""
WITH {FACT_ROWS_SQL}
SELECT crashlocation1, count(*) AS {out}
FROM fact_rows WHERE {where} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT {k}
"""


TOP_FATAL_LOCATIONS_SQL = _top_locations_sql("fatalcount > 0", "fatal_crashes", 5)
TOP_CRASH_LOCATIONS_SQL = _top_locations_sql("TRUE", "total_crashes", 10)
TOP_SERIOUS_INJURY_LOCATIONS_SQL = _top_locations_sql("seriousinjurycount > 0", "injury_crashes", 10)

SERIOUS_INJURIES_BY_YEAR_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT crashyear, CAST(sum(seriousinjurycount) AS BIGINT) AS total_serious_injuries
FROM fact_rows GROUP BY 1 ORDER BY 1
"""

INJURY_TOTALS_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT CAST(sum(fatalcount) AS BIGINT) AS fatal, CAST(sum(seriousinjurycount) AS BIGINT) AS serious,
       CAST(sum(minorinjurycount) AS BIGINT) AS minor
FROM fact_rows
"""


def _count_by_sql(cols: str, out: str, where: str = "TRUE") -> str:
    order = ", ".join(f"{c.strip()} NULLS FIRST" for c in cols.split(","))
    return f"""
WITH {FACT_ROWS_SQL}
SELECT {cols}, count(*) AS {out} FROM fact_rows WHERE {where}
GROUP BY ALL ORDER BY {out} DESC, {order}
"""


CRASHES_BY_WEATHER_LIGHT_SQL = _count_by_sql("weathera, light", "crash_count")
CRASHES_BY_SPEED_LIMIT_SQL = _count_by_sql("speedlimit", "crashes")
CRASHES_BY_ROAD_SURFACE_SQL = _count_by_sql("roadsurface", "crashes")
FATAL_CRASHES_BY_WEATHER_SQL = _count_by_sql("weathera", "fatal_crashes", "fatalcount > 0")

NIGHT_CRASHES_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT count(*) AS night_crashes FROM fact_rows WHERE light = 'Dark'
"""

BUS_CRASHES_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT count(*) AS bus_crashes FROM fact_rows WHERE bus > 0
"""

VEHICLE_TOTALS_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT CAST(sum(carstationwagon) AS BIGINT) AS cars, CAST(sum(motorcycle) AS BIGINT) AS motorcycles,
       CAST(sum(bus) AS BIGINT) AS buses, CAST(sum(othervehicletype) AS BIGINT) AS others
FROM fact_rows
"""

CRASHES_BY_YEAR_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT crashyear, count(*) AS total_crashes FROM fact_rows GROUP BY 1 ORDER BY 1
"""

CRASHES_BY_FINANCIAL_YEAR_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT crashfinancialstartyear, count(*) AS crash_count FROM fact_rows GROUP BY 1 ORDER BY 1
"""

SERIOUS_INJURIES_BY_ROAD_CHARACTER_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT roadcharacter, CAST(sum(seriousinjurycount) AS BIGINT) AS serious_injuries
FROM fact_rows GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1
"""

AVG_INJURIES_PER_CRASH_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT avg(fatalcount + seriousinjurycount + minorinjurycount) AS avg_injuries_per_crash FROM fact_rows
"""

ROADWORKS_PERCENTAGE_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT (20000 * count(*) FILTER (WHERE roadworks = 1) + count(*)) // nullif(2 * count(*), 0) / 100 AS percent_with_roadworks
FROM fact_rows
"""

FATAL_SHARE_BY_SPEED_LIMIT_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT speedlimit, count(*) AS crashes, count(*) FILTER (WHERE fatalcount > 0) AS fatal_crashes,
       count(*) FILTER (WHERE fatalcount > 0) / count(*) AS fatal_share
FROM fact_rows GROUP BY 1 ORDER BY 1
"""

INJURY_SHARE_BY_WEATHER_LIGHT_SQL = f"""
WITH {FACT_ROWS_SQL}
SELECT weathera, light, count(*) AS crashes, count(*) FILTER (WHERE anyinjury = 1) AS injury_crashes,
       count(*) FILTER (WHERE anyinjury = 1) / count(*) AS injury_share
FROM fact_rows GROUP BY 1, 2 ORDER BY 1, 2
"""

CRASHES_YEAR_OVER_YEAR_SQL = f"""
WITH {FACT_ROWS_SQL},
y AS (SELECT crashyear, count(*) AS crashes FROM fact_rows GROUP BY 1)
SELECT y.crashyear, y.crashes, p.crashes AS previous_crashes, y.crashes - p.crashes AS change
FROM y LEFT JOIN y p ON p.crashyear = y.crashyear - 1 ORDER BY 1
"""

TOP_LOCATIONS_PER_YEAR_SQL = f"""
WITH {FACT_ROWS_SQL},
c AS (SELECT crashyear, crashlocation1, count(*) AS crashes FROM fact_rows GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY crashyear ORDER BY crashes DESC, crashlocation1) AS rank FROM c)
SELECT crashyear, CAST(rank AS BIGINT) AS rank, crashlocation1, crashes FROM r WHERE rank <= 3 ORDER BY 1, 2
"""

ROLLING_SERIOUS_INJURIES_SQL = f"""
WITH {FACT_ROWS_SQL},
y AS (SELECT crashyear, sum(seriousinjurycount) AS s FROM fact_rows GROUP BY 1)
SELECT a.crashyear, CAST(coalesce(a.s, 0) AS BIGINT) AS serious_1yr,
       CAST(coalesce((SELECT sum(b.s) FROM y b WHERE b.crashyear BETWEEN a.crashyear - 2 AND a.crashyear), 0) AS BIGINT)
         AS serious_3yr
FROM y a ORDER BY 1
"""
