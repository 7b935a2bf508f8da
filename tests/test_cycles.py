"""Scheduled runs, restaurant periods and crash-table checks against brute force and reference SQL."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kahu.operators import landing as L
from kahu.operators import reports as R
from kahu.operators import restaurants as RS
from kahu.plans import analysis_jobs, cycle_jobs, landing_jobs, report_jobs, stream_jobs
from kahu.schemas import CRASH_SCHEMA, RESTAURANT_COLUMNS
from kahu.sources.tables import read_table
from kahu.streaming import cycles as C
from kahu.streaming import loaders as LD
from kahu.streaming.io import provision_table, read_batches
from kahu.workspace import fresh_dir

from brute import strict_line
from duck import duck

FOLDERS = ["medium_dir", "odd_dir"]


def normal(rows):
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("which", FOLDERS)
@pytest.mark.parametrize("name", ["late_message_lag", "crashes_missing_from_star", "fatal_condition_combinations", "standardize_crash_text"])
def test_against_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    result = getattr(analysis_jobs, name)(spark, data_dir)
    assert normal(result.collect()) == normal(duck(data_dir).sql(getattr(analysis_jobs, f"{name.upper()}_SQL")).fetchall())


def expected_periods(data_dir):
    files = {f"gs://{r['bucket']}/{r['name']}": r["updated"] for r in pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()}
    states = defaultdict(dict)
    for row in pq.read_table(f"{data_dir}/restaurant_csv_lines.parquet").to_pylist():
        values, _ = strict_line(row["line"], RESTAURANT_COLUMNS)
        if values is not None and row["path"] in files:
            of, key = states[values[0]], (row["line_no"], row["path"])
            time = files[row["path"]]
            if time not in of or key > of[time][0]:
                of[time] = (key, tuple("nan" if v != v else v for v in (*values[1:4], values[5])))
    for restaurant, of in states.items():
        starts = []
        for time in sorted(of):
            if not starts or starts[-1][1] != of[time][1]:
                starts.append((time, of[time][1]))
        for i, (time, values) in enumerate(starts):
            yield restaurant, *values, time.replace(tzinfo=None), starts[i + 1][0].replace(tzinfo=None) if i + 1 < len(starts) else None


@pytest.mark.parametrize("which", FOLDERS)
def test_restaurant_periods(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = normal(analysis_jobs.restaurant_change_history(spark, data_dir).collect())
    assert got == normal(expected_periods(data_dir)) and len(got) > 10


def test_an_older_file_splits_a_stored_period(spark):
    # Made-up snapshots of one restaurant: the second day's file arrives last, and then once more.
    run = fresh_dir(spark, "test-history")
    listing = spark.createDataFrame([("b", f"d{i}", f"2025-01-0{i} 00:00:00") for i in (1, 2, 3)], "bucket string, name string, updated string")
    listing = listing.withColumn("updated", F.col("updated").cast("timestamp"))
    counts = []
    for day, cost in ((1, 10), (3, 10), (2, 20), (2, 20)):
        line = spark.createDataFrame([(f"gs://b/d{day}", 1, f"7,1,1,4.5,9,{cost},x")], "path string, line_no bigint, line string")
        line.write.mode("append").parquet(f"{run}/lines")
        stream = spark.readStream.schema(line.schema).parquet(f"{run}/lines")
        LD.merge_restaurant_history(spark, stream, lambda: listing, f"{run}/history", f"{run}/checkpoint")
        periods = LD.VersionedTable(spark, f"{run}/history/periods", RS.PERIOD_SCHEMA).read().orderBy("valid_from").collect()
        counts.append([(r.valid_from.day, r.valid_to and r.valid_to.day, r.approx_cost_for_two) for r in periods])
    split = [(1, 2, 10), (2, 3, 20), (3, None, 10)]
    assert counts == [[(1, None, 10)], [(1, None, 10)], split, split]


@pytest.mark.parametrize("which", FOLDERS)
def test_landing_cycle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    kept = Counter(r["path"] for r in pq.read_table(f"{data_dir}/crash_csv_lines.parquet").to_pylist() if strict_line(r["line"])[1] is None)
    expected = Counter()
    for r in pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist():
        new = r["bucket"] == L.CRASH_BUCKET and r["name"].startswith("data_") and r["name"].endswith(".csv") and r["published"] != "true"
        rows = kept[f"gs://{r['bucket']}/{r['name']}"] if new else 0
        expected[r["generation"], r["bucket"], r["name"], "true" if new else r["published"], new, rows] += 1
    after = cycle_jobs.run_landing_cycle(spark, data_dir)
    assert Counter(tuple(r) for r in after.collect()) == expected and any(k[5] for k in expected)


def test_a_second_cycle_does_nothing_and_a_broken_one_is_completed(spark, small_dir, monkeypatch):
    run = fresh_dir(spark, "test-cycle")
    listing, lines = read_table(spark, small_dir, "landed_files"), read_table(spark, small_dir, "crash_csv_lines")
    provision_table(spark, CRASH_SCHEMA, f"{run}/crashes")

    def cycle(listing, flags, state):
        return C.landing_cycle(spark, listing, lines, f"{run}/{flags}", f"{run}/outbox", f"{run}/crashes", f"{run}/{state}")

    with monkeypatch.context() as patch:
        patch.setattr(C.I, "judge_lines", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cycle(listing, "flags", "state")
    announced = L.to_announce(listing).count()
    assert spark.read.parquet(f"{run}/outbox").count() == announced > 0
    after = cycle(listing, "flags", "state")
    loaded = after.agg(F.sum("loaded_rows")).first()[0]
    assert after.filter("announced").count() == announced and spark.read.parquet(f"{run}/crashes").count() == loaded > 0
    # The next run, one that only has the flags, and one that only has the listing.
    for source, flags, state in ((listing, "flags", "state"), (listing, "flags", "other"), (after.select(*listing.columns), "new-flags", "third")):
        assert cycle(source, flags, state).filter("announced OR loaded_rows > 0").count() == 0
    assert spark.read.parquet(f"{run}/outbox").count() == announced and spark.read.parquet(f"{run}/crashes").count() == loaded


def test_listing_jobs_share_flags(spark, small_dir):
    spark.conf.set(landing_jobs.FLAGS_SETTING, f"{fresh_dir(spark, 'test-flags')}/flags")
    try:
        assert landing_jobs.discover_landed_csv(spark, small_dir).filter("published IS DISTINCT FROM 'true'").count() > 0
        assert stream_jobs.announce_new_files(spark, small_dir).count() > 0
        assert landing_jobs.discover_landed_csv(spark, small_dir).filter("published IS DISTINCT FROM 'true'").count() == 0
        assert stream_jobs.announce_new_files(spark, small_dir).count() == 0
        assert cycle_jobs.run_landing_cycle(spark, small_dir).filter("announced").count() == 0
    finally:
        spark.conf.unset(landing_jobs.FLAGS_SETTING)


def test_recovered_lines_are_added_once(spark, small_dir):
    run = fresh_dir(spark, "test-recovery")
    lines = read_table(spark, small_dir, "crash_csv_lines")
    provision_table(spark, CRASH_SCHEMA, f"{run}/crashes")
    paths = sorted(r.path for r in lines.select("path").distinct().collect())
    counts = []
    for part in (lines.filter(F.col("path") < paths[len(paths) // 2]), lines, lines):
        C.recover_lines(spark, part, f"{run}/crashes", f"{run}/recovered", f"{run}/given_up", f"{run}/state")
        counts.append(spark.read.parquet(f"{run}/crashes").count())
    whole = cycle_jobs.recover_rejected_crash_lines(spark, small_dir).count()
    assert counts[0] < counts[1] == counts[2] == whole


def test_all_reports_from_one_star(spark, small_dir):
    result = cycle_jobs.refresh_all_reports(spark, small_dir).collect()
    assert {r.report for r in result} == {f.__name__ for f in R.PERIODIC} and len(R.PERIODIC) == 18
    # The same reports by their reference SQL, over the crash table that both feeds were added to.
    run = fresh_dir(spark, "test-refresh")
    stream_jobs.load_all_crash_feeds(spark, small_dir).coalesce(1).write.parquet(f"{run}/crashes")
    con = duck(small_dir)
    con.sql(f"CREATE OR REPLACE VIEW crash_records AS SELECT * FROM '{run.removeprefix('file:')}/crashes/*.parquet'")
    expected = Counter()
    for report, keys in R.PERIODIC.items():
        found = con.sql(getattr(report_jobs, f"{report.__name__.upper()}_SQL"))
        for row in found.fetchall():
            groups = [None if v is None else str(v) for v in row[:keys]] + [None] * (2 - keys)
            for measure, value in zip(found.columns[keys:], row[keys:]):
                expected[report.__name__, *groups, measure, None if value is None else round(float(value), 9)] += 1
    assert normal(result) == expected


def test_flags_of_one_generation(spark):
    listing = spark.createDataFrame([(1, "b", "x", None), (2, "b", "y", "no"), (3, "b", "z", None)], "generation bigint, bucket string, name string, published string")
    flags = spark.createDataFrame([("gs://b/x", 1), ("gs://b/x", 1), ("gs://b/y", 9), ("gs://b/z", None)], L.FLAG_SCHEMA)
    assert {r.name: r.published for r in L.with_flags(listing, flags).collect()} == {"x": "true", "y": "no", "z": "true"}
    assert L.with_flags(listing, read_batches(spark, "/nowhere", L.FLAG_SCHEMA)).filter("published = 'true'").count() == 0
