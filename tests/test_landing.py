"""Landing-folder jobs and notification payloads against brute force."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from kahu.operators import landing as L
from kahu.plans import ingest_jobs, landing_jobs, stream_jobs

from brute import lenient_message, strict_line, tolerant_path

CRASH_BUCKET = "crash-landing-zone"


def _listing(data_dir):
    return pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()


def _qualifies(name):
    return name.startswith("data_") and name.endswith(".csv")


def _notices_per_path(data_dir):
    seen, per_path = set(), defaultdict(set)
    for r in pq.read_table(f"{data_dir}/file_notices.parquet").to_pylist():
        if r["topic"] != "crash-files" or r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        path = tolerant_path(r["payload"])
        if path is not None:
            per_path[path].add(r["message_id"])
    return {p: len(ids) for p, ids in per_path.items()}


# Made-up object names for the test, with characters that need escaping.
ODD_NAMES = ["data_cr\r", "data_lf\n", 'data_"quoted".csv', "data_back\\slash.csv", "data_tab\t.csv", "data_ctrl\x01.csv", "data_ā.csv", "data_😀.csv", "data_\x7f.csv", "a/b c.csv"]


def test_payloads_equal_python_json(spark):
    rows = [(i, CRASH_BUCKET, name, 1, None, dt.datetime(2025, 1, 1), None) for i, name in enumerate(ODD_NAMES)]
    listing = spark.createDataFrame(
        rows, "generation bigint, bucket string, name string, size_bytes bigint, content_type string, updated timestamp, published string"
    )
    for r in L.payloads(listing).collect():
        uri = f"gs://{CRASH_BUCKET}/{ODD_NAMES[r.generation]}"
        assert r.gcs_path == uri
        assert bytes(r.payload) == json.dumps({"gcs_path": uri}).encode("utf-8")
        assert json.loads(bytes(r.payload))["gcs_path"] == uri


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_load_audit_and_flag_mismatches(spark, request, which):
    data_dir = request.getfixturevalue(which)
    notices = _notices_per_path(data_dir)
    lines = pq.read_table(f"{data_dir}/crash_csv_lines.parquet").to_pylist()
    per_file, kept = Counter(), Counter()
    for r in lines:
        per_file[r["path"]] += 1
        if strict_line(r["line"])[0] is not None:
            kept[r["path"]] += 1
    expected_audit, expected_mismatch = {}, {}
    for obj in _listing(data_dir):
        if obj["bucket"] != CRASH_BUCKET:
            continue
        uri = f"gs://{CRASH_BUCKET}/{obj['name']}"
        n = notices.get(uri, 0)
        expected_audit[obj["name"]] = (
            obj["published"], _qualifies(obj["name"]), n, per_file[uri], kept[uri], per_file[uri] - kept[uri]
        )
        if _qualifies(obj["name"]):
            flagged = obj["published"] == "true"
            if n > 0 and not flagged:
                expected_mismatch[obj["name"]] = (obj["published"], n, "announced_not_flagged")
            if n == 0 and flagged:
                expected_mismatch[obj["name"]] = (obj["published"], n, "flagged_not_announced")
    audit = {r.name: tuple(r)[1:] for r in landing_jobs.file_load_audit(spark, data_dir).collect()}
    assert audit == expected_audit
    mismatch = {r.name: tuple(r)[1:] for r in landing_jobs.announce_flag_mismatches(spark, data_dir).collect()}
    assert mismatch == expected_mismatch


def test_backfill_loads_every_qualifying_file(spark, medium_dir):
    qualifying = {f"gs://{CRASH_BUCKET}/{o['name']}" for o in _listing(medium_dir) if o["bucket"] == CRASH_BUCKET and _qualifies(o["name"])}
    expected = {
        (r["path"], r["line_no"])
        for r in pq.read_table(f"{medium_dir}/crash_csv_lines.parquet").to_pylist()
        if r["path"] in qualifying and strict_line(r["line"])[0] is not None
    }
    got = {(r.path, r.line_no) for r in landing_jobs.backfill_crash_files(spark, medium_dir).select("path", "line_no").collect()}
    assert got == expected
    again = {(r.path, r.line_no) for r in landing_jobs.backfill_crash_files(spark, medium_dir).select("path", "line_no").collect()}
    assert again == got


def test_records_per_window_match_python(spark, medium_dir):
    seen, windows = set(), defaultdict(lambda: [0, 0, 0])
    for r in pq.read_table(f"{medium_dir}/crash_messages.parquet").to_pylist():
        if r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        t = r["publish_time"]
        start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0, tzinfo=None)
        records, _ = lenient_message(r["payload"])
        w = windows[start]
        w[0] += 1
        w[1] += len(records)
        w[2] += 0 if records else 1
    got = {r.window_start: (r.messages, r.records, r.empty_messages) for r in stream_jobs.crash_records_per_ten_minutes(spark, medium_dir).collect()}
    assert got == {k: tuple(v) for k, v in windows.items()}


def test_announced_file_lines_repeat_per_notice(spark, medium_dir):
    notices = _notices_per_path(medium_dir)
    per_file = Counter(r["path"] for r in pq.read_table(f"{medium_dir}/crash_csv_lines.parquet").to_pylist())
    expected = sum(per_file[p] * n for p, n in notices.items())
    assert ingest_jobs.announced_file_lines(spark, medium_dir).count() == expected


def test_announcement_latency_matches_python(spark, medium_dir):
    first, counts, seen = {}, Counter(), set()
    for r in pq.read_table(f"{medium_dir}/file_notices.parquet").to_pylist():
        if r["topic"] != "crash-files" or r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        path = tolerant_path(r["payload"])
        if path is None:
            continue
        counts[path] += 1
        first[path] = min(first.get(path, r["publish_time"]), r["publish_time"])
    expected = {}
    for o in _listing(medium_dir):
        if o["bucket"] == CRASH_BUCKET and _qualifies(o["name"]):
            uri = f"gs://{CRASH_BUCKET}/{o['name']}"
            wait = (first[uri] - o["updated"]).total_seconds() if uri in first else None
            expected[o["name"]] = (counts[uri], wait)
    got = {r.name: (r.notices, r.latency_seconds) for r in landing_jobs.announcement_latency(spark, medium_dir).collect()}
    assert got.keys() == expected.keys()
    for name, (n, wait) in expected.items():
        assert got[name][0] == n
        assert (got[name][1] is None) == (wait is None)
        if wait is not None:
            assert abs(got[name][1] - wait) < 1e-6


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_reuploaded_files_match_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    contents = defaultdict(list)
    for r in pq.read_table(f"{data_dir}/crash_csv_lines.parquet").to_pylist():
        contents[r["path"]].append((r["line_no"], r["line"]))
    groups = defaultdict(list)
    for path, rows in contents.items():
        groups[tuple(sorted(rows))].append(path)
    expected = {}
    for paths in groups.values():
        if len(paths) > 1:
            for p in paths:
                expected[p] = (len(contents[p]), len(paths), min(paths))
    got = {r.path: (r.lines, r.copies, r.first_path) for r in landing_jobs.reuploaded_crash_files(spark, data_dir).collect()}
    assert got == expected
