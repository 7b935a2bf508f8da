"""Star schema and reports against their reference SQL, plus id invariants."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kahu.operators import reports
from kahu.plans import analysis_jobs, landing_jobs, report_jobs, star_jobs
from kahu.workspace import fresh_dir

from duck import duck

WITH_SQL = {
    **{name: (star_jobs, name) for name in [
        "dim_date", "dim_location", "dim_weather", "dim_vehicle", "dim_road", "fact_crash", "build_star_schema",
        "build_training_data", "incremental_star_refresh", "dimension_id_drift",
    ]},
    **{name: (report_jobs, name) for name in [
        "severity_distribution", "top_fatal_locations", "serious_injuries_by_year", "injury_totals",
        "crashes_by_weather_light", "night_crashes", "crashes_by_speed_limit", "crashes_by_road_surface",
        "bus_crashes", "vehicle_totals", "top_crash_locations", "top_serious_injury_locations", "crashes_by_year",
        "crashes_by_financial_year", "fatal_crashes_by_weather", "serious_injuries_by_road_character",
        "avg_injuries_per_crash", "roadworks_percentage", "fatal_share_by_speed_limit",
        "injury_share_by_weather_light", "crashes_year_over_year", "top_locations_per_year", "rolling_serious_injuries",
    ]},
    **{name: (analysis_jobs, name) for name in [
        "duplicate_crash_records", "crash_column_profile", "raw_vs_derived_severity", "severity_by_region_rollup",
    ]},
    **{name: (landing_jobs, name) for name in ["discover_landed_csv", "notice_redeliveries"]},
}


def _norm(rows):
    def one(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6)
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            return v.replace(tzinfo=None)
        return v

    return sorted((tuple(one(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    module, attr = WITH_SQL[name]
    got = _norm(getattr(module, attr)(spark, data_dir).collect())
    expected = _norm(duck(data_dir).sql(getattr(module, f"{attr.upper()}_SQL")).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", ["dim_location", "dim_road", "dim_vehicle", "dim_weather", "dim_date"])
def test_ids_are_dense_and_unique(spark, odd_dir, name):
    dim = getattr(star_jobs, name)(spark, odd_dir)
    id_col = dim.columns[0]
    ids = sorted(r[0] for r in dim.select(id_col).collect())
    assert ids == list(range(1, len(ids) + 1))


def test_reports_are_ordered(spark, small_dir):
    rows = report_jobs.top_crash_locations(spark, small_dir).collect()
    keys = [(-r.total_crashes, r.crashlocation1) for r in rows]
    assert keys == sorted(keys)
    years = [r.crashyear for r in report_jobs.crashes_by_year(spark, small_dir).collect()]
    assert years == sorted(years)


def test_incremental_refresh_keeps_ids_and_is_idempotent(spark, small_dir):
    from pyspark.sql import functions as F

    from kahu.operators import star as S
    from kahu.workspace import fresh_dir

    crashes = star_jobs.read_crashes(spark, small_dir)
    old = crashes.filter(F.col("crashyear").isNull() | (F.col("crashyear") < 2020))
    new = crashes.filter(F.col("crashyear") >= 2020)
    star = S.write_star(spark, old, fresh_dir(spark, "test-refresh"))
    before = {tuple(r[1:]): r[0] for r in star.dim("dim_road").collect()}
    facts_before = star.fact().count()
    S.refresh_star(spark, star, new, "b1")
    after = {tuple(r[1:]): r[0] for r in star.dim("dim_road").collect()}
    assert all(after[k] == v for k, v in before.items())
    facts_once = star.fact().count()
    assert facts_once == facts_before + S.fact_rows(new).count()
    S.refresh_star(spark, star, new, "b1")
    assert star.fact().count() == facts_once
    assert {tuple(r[1:]): r[0] for r in star.dim("dim_road").collect()} == after


def test_fact_without_broadcast_uses_salted_joins_and_matches(spark, medium_dir, monkeypatch):
    from kahu.operators import star as S

    monkeypatch.setattr(S, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(S, "ROWS_PER_SALT", 50)
    star_jobs.build_star_schema(spark, medium_dir)
    expected = _norm(duck(medium_dir).sql(star_jobs.FACT_CRASH_SQL).fetchall())
    got = _norm(star_jobs.fact_crash(spark, medium_dir).collect())
    assert got == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fact_preview_shows_ten_different_facts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    facts = Counter(_norm(duck(data_dir).sql(star_jobs.FACT_YEARS_SQL).fetchall()))
    preview = Counter(_norm(star_jobs.fact_date_preview(spark, data_dir).collect()))
    assert preview <= facts and preview.total() == min(10, facts.total())


def test_salted_join_equals_plain_join(spark, monkeypatch):
    from kahu.operators import star as S
    from kahu.operators.star import hot_keys, salted_join

    monkeypatch.setattr(S, "ROWS_PER_SALT", 100)

    # Made-up rows for the test: one key holds most rows, some keys have no match.
    rows = spark.createDataFrame([("hot", i % 7) for i in range(5000)] + [(f"k{i}", i) for i in range(300)], "k string, v bigint")
    dim = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i + 2) for i in range(0, 300, 2)], "k string, id bigint")
    hot = hot_keys(rows, ["k"], fraction=0.5)
    assert [r.k for r in hot.collect()] == ["hot"]
    # About 5,000 rows, counted from a sample, at 100 rows a salt.
    assert 40 <= hot.first()["_salts"] <= 60
    split = sorted(tuple(r) for r in salted_join(rows, dim, ["k"], hot).select("k", "v", "id").collect())
    plain = sorted(tuple(r) for r in rows.join(dim, ["k"]).select("k", "v", "id").collect())
    assert split == plain


def test_hot_keys_from_counted_rows(spark, medium_dir):
    from kahu.operators import star as S
    from kahu.operators.dimension import ROWS

    star_jobs.build_star_schema(spark, medium_dir)
    star = star_jobs.current_star(spark, medium_dir)
    counts = star.rows_per_id()["dim_location"]
    crashes = star_jobs.read_crashes(spark, medium_dir)
    assert counts.agg(F.sum(ROWS)).first()[0] == crashes.count()
    hot = {tuple(r)[:2] for r in S.hot_keys_from_counts(star.dim("dim_location"), counts, ["crashlocation1", "crashlocation2"]).collect()}
    per_pair = crashes.groupBy("crashlocation1", "crashlocation2").count()
    threshold = S.HOT_SHARE * crashes.count()
    expected = {(r[0], r[1]) for r in per_pair.filter(F.col("count") >= threshold).collect()}
    assert hot == expected and len(hot) <= 1 / S.HOT_SHARE


def test_a_killed_rebuild_leaves_the_old_star(spark, small_dir):
    from kahu.operators import star as S

    crashes = star_jobs.read_crashes(spark, small_dir)
    star = S.write_star(spark, crashes, fresh_dir(spark, "test-killed"))
    before, facts = star.fact(), star.fact().count()
    failing = before.selectExpr("*").withColumn("anyinjury", F.raise_error(F.lit("made up for the test")).cast("bigint"))
    with pytest.raises(Exception):
        S.write_fact_batch(failing, star, S.FULL_BUILD, whole=True)
    assert star.fact().count() == facts > 0
    S.write_star(spark, crashes.limit(0), star.root)
    assert star.fact().count() == 0 and before.count() == facts


def test_roadworks_halves_round_up(spark):
    class TwoRoads:
        def fact(self):
            return spark.range(20_000).selectExpr("CASE WHEN id < 7 THEN 1L ELSE 2L END AS road_id")

        def dim(self, name):
            return spark.createDataFrame([(1, 1), (2, 0)], "road_id bigint, roadworks bigint")

    assert reports.roadworks_percentage(TwoRoads()).first()[0] == 0.04
