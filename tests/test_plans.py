"""Plan shape: scans read only what a job needs, filters reach the scan, facts aggregate before joins."""

import re

from kahu.plans import report_jobs, star_jobs


def _scan_columns(scan_line: str) -> list[str]:
    """Column names a FileScan outputs (``batch`` is the folder partition column)."""
    listed = re.search(r"FileScan parquet \[([^\]]*)\]", scan_line).group(1)
    return [c.split("#")[0] for c in listed.split(",")]


def _plan(df) -> str:
    # Long enough for all filters of a scan.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(report_jobs.top_fatal_locations(spark, small_dir))
    fact_scans = [line for line in plan.split("\n") if "fact_crash" in line]
    assert fact_scans
    assert sorted(_scan_columns(fact_scans[0])) == ["batch", "fatalcount", "location_id"]
    assert "GreaterThan(fatalcount,0)" in fact_scans[0]


def test_fact_is_aggregated_before_the_dimension_join(spark, small_dir):
    plan = report_jobs.crashes_by_speed_limit(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [road_id" in plan[join_at:]


def test_fact_build_scan_reads_only_keys_and_measures(spark, small_dir):
    from kahu.operators import star as S

    star = star_jobs.current_star(spark, small_dir)
    dims = {n: star.dim(n) for n in S.DIMENSIONS}
    plan = _plan(S.build_fact(spark, star_jobs.read_crashes(spark, small_dir), dims))
    crash_scan = [line for line in plan.split("\n") if "crash_records" in line][0]
    assert len(_scan_columns(crash_scan)) == 19
    assert "isnotnull(crashlocation1" in crash_scan
