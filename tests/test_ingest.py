"""Strict and lenient validation against brute-force Python statements of the rules."""

import pyarrow.parquet as pq
import pytest

from kahu.functions.notices import strict_notice, tolerant_notice
from kahu.operators import ingest as I
from kahu.schemas import CRASH_COLUMNS, RESTAURANT_COLUMNS

from brute import lenient_message, same_row, strict_line, tolerant_path

NAMES = [n for n, _ in CRASH_COLUMNS]


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("table,columns", [("crash_csv_lines", CRASH_COLUMNS), ("restaurant_csv_lines", RESTAURANT_COLUMNS)])
def test_strict_lines_match_python(spark, request, which, table, columns):
    data_dir = request.getfixturevalue(which)
    path = f"{data_dir}/{table}.parquet"
    judged = I.judge_lines(spark.read.parquet(path), columns).collect()
    names = [n for n, _ in columns]
    got_kept = {(r.path, r.line_no): tuple(r[n] for n in names) for r in judged if r.reason is None}
    got_rejected = {(r.path, r.line_no): (r.reason, r.column_name) for r in judged if r.reason is not None}
    source = pq.read_table(path).to_pylist()
    assert len(judged) == len(source), "kept and rejected lines together are all lines"
    for row in source:
        key = (row["path"], row["line_no"])
        values, rejection = strict_line(row["line"], columns)
        if values is not None:
            assert same_row(got_kept[key], values), key
        else:
            assert got_rejected[key] == rejection, key


def test_strict_parse_splits_each_line_once(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/crash_csv_lines.parquet")
    plan = I.parse_crash_lines_strict(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_lenient_messages_match_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    path = f"{data_dir}/crash_messages.parquet"
    messages = spark.read.parquet(path)
    got = {(r.message_id, r.record_no): tuple(r[n] for n in NAMES) for r in I.parse_crash_messages_lenient(messages).collect()}
    losses = {r.message_id: (r.reason, r.first_lost_record, r.lost_records) for r in I.message_rejects(messages).collect()}
    expected, expected_losses, seen = {}, {}, set()
    for row in pq.read_table(path).to_pylist():
        if row["message_id"] in seen:
            continue
        seen.add(row["message_id"])
        records, loss = lenient_message(row["payload"])
        for number, values in records:
            expected[(row["message_id"], number)] = values
        if loss:
            expected_losses[row["message_id"]] = loss
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert same_row(got[key], values), key
    assert losses == expected_losses


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_tolerant_notice_paths_match_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    path = f"{data_dir}/file_notices.parquet"
    notices = I.topic_notices(spark.read.parquet(path), I.CRASH_TOPIC)
    got = {r.message_id: r.gcs_path for r in I.extract_paths_tolerant(notices).collect()}
    dropped = {r.message_id for r in I.notice_rejects(notices).collect()}
    expected = {}
    all_ids = set()
    for row in pq.read_table(path).to_pylist():
        if row["topic"] != I.CRASH_TOPIC:
            continue
        all_ids.add(row["message_id"])
        p = tolerant_path(row["payload"])
        if p is not None:
            expected[row["message_id"]] = p
    assert got == expected
    assert dropped == all_ids - set(expected)


# Made-up notification payloads for the test.
NOTICES = [
    (b'{"gcs_path": "gs://b/data_1.csv"}', None, "gs://b/data_1.csv"),
    (b'{"gcs_path": "gs://b/x.csv", "extra": 1}', None, "gs://b/x.csv"),
    (b'{"gcs_path": "a", "gcs_path": "b"}', None, "b"),
    (b'  {"gcs_path": "p"}\n', None, "p"),
    (b'{"gcs_path": ""}', "no_path", None),
    (b'{"gcs_path": null}', "no_path", None),
    (b'{"gcs_path": 5}', "no_path", None),
    (b"{}", "no_path", None),
    (b'{"path": "x"}', "no_path", None),
    (b"[1]", "not_object", None),
    (b"not json", "not_json", None),
    (b"{'gcs_path': 'x'}", "not_json", None),
    (b'{"gcs_path": "a"} trailing', "not_json", None),
    (b"", "not_json", None),
    (b'{"gcs_path": "\xff"}', "invalid_utf8", None),
]


def test_tolerant_notice_rules(spark):
    df = spark.createDataFrame(
        [(i, "crash-files", None, p) for i, (p, _, _) in enumerate(NOTICES)],
        "message_id bigint, topic string, publish_time timestamp, payload binary",
    )
    classified = {r.message_id: (r.reason, r.gcs_path) for r in I.classify_tolerant(df).collect()}
    for i, (_, reason, path) in enumerate(NOTICES):
        assert classified[i] == (reason, path)


def test_strict_notice_passes_values_and_fails_on_bad_payload(spark):
    schema = "message_id bigint, topic string, publish_time timestamp, payload binary"
    good = spark.createDataFrame(
        [(1, "restaurant-files", None, b'{"gcs_path": ""}'), (2, "restaurant-files", None, b'{"gcs_path": null}'),
         (3, "restaurant-files", None, b'{"gcs_path": 5}'), (4, "restaurant-files", None, b'{"gcs_path": "gs://r/a.csv", "k": 1}')],
        schema,
    )
    got = {r.message_id: r.gcs_path for r in I.extract_paths_strict(good).collect()}
    assert got == {1: "", 2: None, 3: "5", 4: "gs://r/a.csv"}
    bad = spark.createDataFrame([(9, "restaurant-files", None, b"{}")], schema)
    with pytest.raises(Exception):
        I.extract_paths_strict(bad).collect()


def test_restaurant_rules_on_made_up_lines(spark):
    # Made-up restaurant lines for the test.
    lines = [
        ("p", 1, "1,2,3,4.1,775,800,2025-01-01", True),
        ("p", 2, "1,2,3,4.1,775,800,not-a-date", True),
        ("p", 3, "1,2,3,4.1,775,800,", True),
        ("p", 4, "restaurant_id,location_id,cuisine_id,rate,votes,approx_cost_for_two,ingestion_date", False),
        ("p", 5, "1,2,3,4.1/5,775,800,2025-01-01", False),
        ("p", 6, '1,2,3,4.1,775,"1,200",2025-01-01', False),
        ("p", 7, "1,2,3,4.1,775,800", False),
        ("p", 8, "1,2,3,4.1,775,800,2025-01-01,x", False),
        ("p", 9, " 7 ,2,3,NEW,775,800,2025-01-01", False),
    ]
    df = spark.createDataFrame([(a, b, c) for a, b, c, _ in lines], "path string, line_no bigint, line string")
    kept = {r.line_no for r in I.parse_restaurant_lines(df).collect()}
    assert kept == {n for _, n, _, k in lines if k}


def test_short_record_can_be_skipped_alone(spark):
    # Made-up crash message for the test: a record, a short record, another record.
    full = ",".join(["0"] * 42)
    payload = f"{full}\n1,2,3\n{full}".encode()
    df = spark.createDataFrame([(1, None, payload)], "message_id bigint, publish_time timestamp, payload binary")
    ends = [r.record_no for r in I.parse_crash_messages_lenient(df).collect()]
    skips = [r.record_no for r in I.parse_crash_messages_lenient(df, short_ends_message=False).collect()]
    assert ends == [1]
    assert sorted(skips) == [1, 3]


def test_notices_no_reader_can_hold_are_dropped(spark):
    # Made-up payloads: nesting too deep for the JSON reader, and half a surrogate pair.
    payloads = [b"[" * 200_000, b'{"gcs_path": "\\ud800"}', b'{"gcs_path": "gs://b/a.csv"}']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "message_id bigint, payload binary")
    for rule in (tolerant_notice, strict_notice):
        found = [tuple(r[0]) for r in df.orderBy("message_id").select(rule("payload")).collect()]
        assert found == [("not_json", None), ("no_path", None), (None, "gs://b/a.csv")]
