"""Brute-force checks of the remaining jobs."""

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from kahu.plans import analysis_jobs, ingest_jobs, model_jobs, stream_jobs
from kahu.schemas import CRASH_COLUMNS, RESTAURANT_COLUMNS, STAR_KEYS

from brute import restaurant_snapshot, strict_line, tolerant_path

NAMES = [n for n, _ in CRASH_COLUMNS]


def _rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def test_reject_summary(spark, medium_dir):
    groups, files = Counter(), defaultdict(set)
    for r in _rows(medium_dir, "crash_csv_lines"):
        values, rejection = strict_line(r["line"])
        if values is None:
            groups[rejection] += 1
            files[rejection].add(r["path"])
    got = [(r.reason, r.column_name, r.rejected_lines, r.files) for r in ingest_jobs.reject_summary(spark, medium_dir).collect()]
    assert sorted(got, key=repr) == sorted(((k[0], k[1], n, len(files[k])) for k, n in groups.items()), key=repr)
    counts = [g[2] for g in got]
    assert counts == sorted(counts, reverse=True)


def test_restaurant_summaries(spark, medium_dir):
    snapshot = restaurant_snapshot(medium_dir)
    per_location = defaultdict(list)
    for values in snapshot.values():
        per_location[values[1]].append(values)
    got = {r.location_id: r for r in analysis_jobs.restaurant_rating_by_location(spark, medium_dir).collect()}
    assert set(got) == set(per_location)
    for loc, rows in per_location.items():
        rates = [v[3] for v in rows if not math.isnan(v[3])]
        r = got[loc]
        assert r.restaurants == len(rows)
        assert r.total_votes == sum(v[4] for v in rows)
        assert math.isclose(r.avg_cost_for_two, sum(v[5] for v in rows) / len(rows))
        assert (r.avg_rate is None) if not rates else math.isclose(r.avg_rate, sum(rates) / len(rates))

    daily = defaultdict(list)
    for r in _rows(medium_dir, "restaurant_csv_lines"):
        values, _ = strict_line(r["line"], RESTAURANT_COLUMNS)
        if values is not None:
            daily[values[6]].append(values[0])
    got_daily = {r.ingestion_date: (r.rows, r.restaurants) for r in analysis_jobs.restaurant_daily_counts(spark, medium_dir).collect()}
    assert got_daily == {d: (len(ids), len(set(ids))) for d, ids in daily.items()}


def test_restaurant_loader(spark, medium_dir):
    seen, paths = set(), []
    for r in _rows(medium_dir, "file_notices"):
        if r["topic"] != "restaurant-files" or r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        paths.append(json.loads(r["payload"].decode("utf-8"))["gcs_path"])
    kept = defaultdict(list)
    for r in _rows(medium_dir, "restaurant_csv_lines"):
        values, _ = strict_line(r["line"], RESTAURANT_COLUMNS)
        if values is not None:
            kept[r["path"]].append(values)
    expected = Counter(v for p in paths for v in kept.get(p, []))
    got = Counter(tuple(r) for r in stream_jobs.load_restaurant_files(spark, medium_dir).collect())
    assert got == expected


def test_end_to_end_fatal_locations(spark, medium_dir):
    seen, per_path = set(), Counter()
    for r in _rows(medium_dir, "file_notices"):
        if r["topic"] != "crash-files" or r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        p = tolerant_path(r["payload"])
        if p is not None:
            per_path[p] += 1
    fatal = Counter()
    key_index = [NAMES.index(k) for k in STAR_KEYS]
    for r in _rows(medium_dir, "crash_csv_lines"):
        values, _ = strict_line(r["line"])
        if values is None or r["path"] not in per_path:
            continue
        if all(values[i] is not None for i in key_index) and values[NAMES.index("fatalcount")] > 0:
            fatal[values[NAMES.index("crashlocation1")]] += per_path[r["path"]]
    expected = sorted(fatal.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:5]
    got = [(r.crashlocation1, r.fatal_crashes) for r in stream_jobs.landed_files_to_fatal_locations(spark, medium_dir).collect()]
    assert got == expected


def test_prediction_sample_and_context_model(spark, small_dir):
    sample = model_jobs.predict_severity_sample(spark, small_dir).collect()
    facts = model_jobs.training_table(spark, small_dir).count()
    assert len(sample) == min(10, facts)
    for r in sample:
        probs = [r.prob_fatal, r.prob_serious, r.prob_minor, r.prob_no_injury]
        assert math.isclose(sum(probs), 1.0, abs_tol=1e-6) and r.probability == max(probs)
    context = model_jobs.severity_model_context_only(spark, small_dir).first()
    assert context.rows_trained + context.rows_evaluated == facts
    for name in ["accuracy", "precision", "recall", "f1_score", "roc_auc"]:
        assert 0.0 <= context[name] <= 1.0


def test_restaurant_rating_trend(spark, medium_dir):
    times = {f"gs://{o['bucket']}/{o['name']}": o["updated"] for o in _rows(medium_dir, "landed_files")}
    last = {}
    for r in _rows(medium_dir, "restaurant_csv_lines"):
        values, _ = strict_line(r["line"], RESTAURANT_COLUMNS)
        if values is None or r["path"] not in times:
            continue
        key = (r["path"], values[0])
        if key not in last or r["line_no"] > last[key][0]:
            last[key] = (r["line_no"], values[1], values[3])
    groups = defaultdict(list)
    for (path, _), (_, location, rate) in last.items():
        groups[(location, path)].append(rate)
    got = {(r.location_id, r.path): r for r in analysis_jobs.restaurant_rating_trend(spark, medium_dir).collect()}
    assert set(got) == set(groups)
    for key, rates in groups.items():
        r = got[key]
        assert r.restaurants == len(rates)
        assert r.snapshot_day == times[key[1]].date()
        good = [x for x in rates if not math.isnan(x)]
        assert (r.avg_rate is None) if not good else math.isclose(r.avg_rate, sum(good) / len(good))
