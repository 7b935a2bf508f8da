"""Invariants: empty input, repartitioning, fact rows versus crash rows."""

import pytest
from pyspark.sql import functions as F

from kahu.plans import analysis_jobs, report_jobs, star_jobs
from kahu.schemas import CRASH_SCHEMA, STAR_KEYS
from kahu.workspace import fresh_dir

ONE_ROW_REPORTS = {
    "injury_totals": (None, None, None),
    "night_crashes": (0,),
    "bus_crashes": (0,),
    "vehicle_totals": (None, None, None, None),
    "avg_injuries_per_crash": (None,),
    "roadworks_percentage": (None,),
}


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = fresh_dir(spark, "test-empty")
    # One empty partition, so the written table carries its schema.
    spark.createDataFrame([], CRASH_SCHEMA).coalesce(1).write.parquet(f"{folder}/crash_records.parquet")
    return folder


@pytest.mark.parametrize("name,expected", sorted(ONE_ROW_REPORTS.items()))
def test_one_row_reports_on_empty_table(spark, empty_dir, name, expected):
    rows = getattr(report_jobs, name)(spark, empty_dir).collect()
    assert [tuple(r) for r in rows] == [expected]


@pytest.mark.parametrize(
    "name",
    ["severity_distribution", "top_fatal_locations", "crashes_by_year", "top_locations_per_year", "rolling_serious_injuries"],
)
def test_grouped_reports_on_empty_table(spark, empty_dir, name):
    assert getattr(report_jobs, name)(spark, empty_dir).collect() == []


def test_empty_table_summaries(spark, empty_dir):
    q = analysis_jobs.approx_location_crash_quantiles(spark, empty_dir).first()
    assert tuple(q) == (0, None, None, None, None)
    assert analysis_jobs.approx_heavy_fatal_locations(spark, empty_dir).collect() == []
    profile = analysis_jobs.crash_column_profile(spark, empty_dir).collect()
    assert len(profile) == 42 and all(r.rows == 0 for r in profile)
    assert analysis_jobs.road_network_components(spark, empty_dir).collect() == []
    assert star_jobs.dim_location(spark, empty_dir).collect() == []


def test_fact_rows_are_crashes_with_every_key(spark, odd_dir):
    crashes = spark.read.parquet(f"{odd_dir}/crash_records.parquet")
    complete = crashes
    for k in STAR_KEYS:
        complete = complete.filter(F.col(k).isNotNull())
    assert star_jobs.build_star_schema(spark, odd_dir).count() == complete.count()


@pytest.mark.parametrize("name", ["top_crash_locations", "crashes_by_weather_light", "top_locations_per_year"])
def test_results_survive_repartitioning(spark, small_dir, name):
    job = getattr(report_jobs, name)
    before = job(spark, small_dir).collect()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = job(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after
