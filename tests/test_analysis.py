"""Road networks, approximate summaries and restaurant snapshots against brute force."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kahu.operators import restaurants as RS
from kahu.operators import road_graph as G
from kahu.operators.quality import duplicate_rows
from kahu.operators.spelling import standardize
from kahu.plans import analysis_jobs
from kahu.schemas import CRASH_SCHEMA

from brute import restaurant_snapshot
from duck import duck


def _union_find_components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    out = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode("utf-32-be"))
        for n in group:
            out[n] = (smallest, len(group))
    return out


def test_road_components_match_union_find(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/crash_records.parquet", columns=["crashlocation1", "crashlocation2"]).to_pylist()
    nodes = {v for r in rows for v in (r["crashlocation1"], r["crashlocation2"]) if v}
    pairs = [(r["crashlocation1"], r["crashlocation2"]) for r in rows if r["crashlocation1"] and r["crashlocation2"]]
    expected = _union_find_components(pairs, nodes)
    got = {r.road: (r.component, r.component_size) for r in analysis_jobs.road_network_components(spark, odd_dir).collect()}
    assert got == expected


def test_components_on_a_made_up_chain(spark):
    # Made-up road names for the test: a long chain and a separate pair.
    names = [f"R{i:03d}" for i in range(60)]
    rows = [(names[i], names[i + 1]) for i in range(59)] + [("X", "Y"), ("Z", None), ("Z", "")]
    crash = spark.createDataFrame(rows, "crashlocation1 string, crashlocation2 string")
    got = {r.road: (r.component, r.component_size) for r in G.road_network_components(crash).collect()}
    assert all(got[n] == ("R000", 60) for n in names)
    assert got["Y"] == ("X", 2) and got["Z"] == ("Z", 1)


def test_approximations_within_bounds(spark, medium_dir):
    con = duck(medium_dir)
    where = (
        "crashyear IS NOT NULL AND crashfinancialstartyear IS NOT NULL AND crashlocation1 IS NOT NULL "
        "AND crashlocation2 IS NOT NULL AND weathera IS NOT NULL AND light IS NOT NULL AND bus IS NOT NULL "
        "AND carstationwagon IS NOT NULL AND motorcycle IS NOT NULL AND othervehicletype IS NOT NULL "
        "AND speedlimit IS NOT NULL AND roadsurface IS NOT NULL AND roadcharacter IS NOT NULL "
        "AND roadworks IS NOT NULL AND trafficcontrol IS NOT NULL"
    )
    exact = dict(con.sql(f"SELECT crashyear, count(DISTINCT crashlocation1) FROM crash_records WHERE {where} GROUP BY 1").fetchall())
    approx = {r.crashyear: r.approx_distinct_roads for r in analysis_jobs.approx_distinct_locations_per_year(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[y] - exact[y]) <= 0.05 * exact[y] for y in exact)

    counts = sorted(n for (n,) in con.sql(f"SELECT count(*) FROM crash_records WHERE {where} GROUP BY crashlocation1").fetchall())
    q = analysis_jobs.approx_location_crash_quantiles(spark, medium_dir).first()
    n = len(counts)
    assert q.roads == n and q.max_crashes == counts[-1]
    for value, quantile in [(q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)]:
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert any(abs(r - quantile * n) <= 0.01 * n + 1 for r in ranks)

    fatal = dict(con.sql(f"SELECT crashlocation1, count(*) FROM crash_records WHERE {where} AND fatalcount > 0 GROUP BY 1").fetchall())
    total = sum(fatal.values())
    heavy = {r.crashlocation1: r.approx_fatal_crashes for r in analysis_jobs.approx_heavy_fatal_locations(spark, medium_dir).collect()}
    assert {r for r, c in fatal.items() if c >= 0.02 * total} <= set(heavy)
    assert all(fatal[r] >= 0.015 * total and abs(heavy[r] - fatal[r]) <= 0.005 * total for r in heavy)

    labels = dict(con.sql(
        f"SELECT CASE WHEN fatalcount > 0 THEN 'Fatal' WHEN seriousinjurycount > 0 THEN 'Serious' "
        f"WHEN minorinjurycount > 0 THEN 'Minor' ELSE 'No Injury' END, count(*) FROM crash_records WHERE {where} GROUP BY 1"
    ).fetchall())
    sampled = {r.crashseverity: r.estimated_crashes for r in analysis_jobs.sampled_severity_distribution(spark, medium_dir).collect()}
    p = 0.1
    for label, true in labels.items():
        if true >= 100 / p:
            assert label in sampled
        if label in sampled:
            assert abs(sampled[label] - true) <= 4 * math.sqrt(true * (1 - p) / p) + 1 / p


def test_restaurant_snapshot_matches_brute_force(spark, medium_dir):
    expected = restaurant_snapshot(medium_dir)
    got = {r.restaurant_id: tuple(r) for r in analysis_jobs.restaurant_current_snapshot(spark, medium_dir).collect()}
    assert got == expected


def test_snapshot_merge_is_order_independent(spark, medium_dir):
    from kahu.operators import ingest as I

    lines = spark.read.parquet(f"{medium_dir}/restaurant_csv_lines.parquet")
    timed = RS.with_file_time(I.parse_restaurant_lines(lines), spark.read.parquet(f"{medium_dir}/landed_files.parquet"))
    paths = sorted(r.path for r in timed.select("path").distinct().collect())

    def fold(order):
        current = RS.latest_timed(timed.filter(F.col("path") == order[0]))
        for p in order[1:] + order[:1]:
            current = RS.merge_snapshot(current, timed.filter(F.col("path") == p))
        return sorted(tuple(r) for r in current.collect())

    whole = sorted(tuple(r) for r in RS.latest_timed(timed).collect())
    assert fold(paths) == whole
    assert fold(list(reversed(paths))) == whole


def test_streamed_merge_of_out_of_order_files_equals_batch(spark, medium_dir):
    from kahu.streaming import loaders as LD
    from kahu.streaming.io import stream_table
    from kahu.workspace import fresh_dir

    lines = spark.read.parquet(f"{medium_dir}/restaurant_csv_lines.parquet")
    listing = spark.read.parquet(f"{medium_dir}/landed_files.parquet")
    paths = sorted(r.path for r in lines.select("path").distinct().collect())
    folder = fresh_dir(spark, "test-restaurant-lines")
    run = fresh_dir(spark, "test-restaurant-merge")
    # Newest file first, then older ones, then the newest again (a rerun).
    for p in list(reversed(paths)) + paths[-1:]:
        lines.filter(F.col("path") == p).write.mode("append").parquet(folder)
        LD.merge_restaurant_snapshots(spark, stream_table(spark, folder), lambda: listing, f"{run}/current", f"{run}/ck")
    merged = RS.as_snapshot(LD.current_restaurants(spark, f"{run}/current"))
    batch = RS.latest_per_restaurant(RS.with_file_time(_parse_restaurants(lines), listing))
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in batch.collect())


def test_merge_holds_lines_until_their_file_is_listed(spark, medium_dir):
    from kahu.streaming import loaders as LD
    from kahu.streaming.io import stream_table
    from kahu.workspace import file_names, fresh_dir

    lines = spark.read.parquet(f"{medium_dir}/restaurant_csv_lines.parquet")
    listing = spark.read.parquet(f"{medium_dir}/landed_files.parquet")
    paths = sorted(r.path for r in RS.with_file_time(_parse_restaurants(lines), listing).select("path").distinct().collect())
    folder, run = fresh_dir(spark, "test-late-lines"), fresh_dir(spark, "test-late-listing")
    listings = iter([listing.limit(0), listing, listing])

    # Three batches, the last a rerun; no file is listed yet when the first arrives.
    for p in [*paths[:2], paths[0]]:
        lines.filter(F.col("path") == p).coalesce(1).write.mode("append").parquet(folder)

    stream = stream_table(spark, folder, max_files_per_trigger=1)
    LD.merge_restaurant_snapshots(spark, stream, lambda: next(listings), f"{run}/current", f"{run}/ck")
    merged = RS.as_snapshot(LD.current_restaurants(spark, f"{run}/current"))
    batch = RS.latest_per_restaurant(RS.with_file_time(_parse_restaurants(lines.filter(F.col("path").isin(paths[:2]))), listing))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, batch.collect()))
    # Of three versions, the oldest is gone.
    assert file_names(spark, f"{run}/current") == ["version=1", "version=2"]


def _parse_restaurants(lines):
    from kahu.operators import ingest as I

    return I.parse_restaurant_lines(lines)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_that_occur_once_are_not_shuffled_to_find_repeated_ones(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(duplicate_rows(spark.read.parquet(f"{small_dir}/crash_records.parquet")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_columns_without_padded_values_are_not_stripped_again(spark):
    row = [{"string": "Dry", "bigint": 1, "double": 1.0}[f.dataType.simpleString()] for f in CRASH_SCHEMA.fields]
    clean, _ = standardize(spark.createDataFrame([row, row], CRASH_SCHEMA))
    assert [list(r) for r in clean.collect()] == [row, row]
    assert "regexp_replace" not in _plan(clean) and "trim(" not in _plan(clean)
    padded, _ = standardize(spark.createDataFrame([["\u00a0 Dry\t" if v == "Dry" else v for v in row]], CRASH_SCHEMA))
    assert list(padded.first()) == row
