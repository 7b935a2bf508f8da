"""Property checks: random edge-heavy strings, parsed by Spark and by Python, must agree."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kahu.functions import csv_text, numbers

from brute import py_float, py_int, same

NUMBER_ALPHABET = list("0123456789+-_.eE ") + ["\t", "\xa0", " ", "\x1c", "٣", "𝟗", "０", "n", "a", "i", "f", "x", "d"]
CSV_ALPHABET = list('a,"  ,"b') + ["\t", "Ā"]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.text(alphabet=NUMBER_ALPHABET, max_size=12), min_size=50, max_size=200))
def test_number_rules_agree_with_python(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", numbers.to_bigint(F.col("t")).alias("n"), numbers.to_double(F.col("t")).alias("d")
    ).collect()
    for r in rows:
        text = texts[r.i]
        assert r.n == py_int(text), repr(text)
        assert same(r.d, py_float(text)), repr(text)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.text(alphabet=CSV_ALPHABET, max_size=20), min_size=50, max_size=200))
def test_field_splitting_agrees_with_python(spark, lines):
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string").select(
        "i", csv_text.fields(F.col("line")).alias("f")
    ).collect()
    for r in rows:
        parsed = list(csv.reader([lines[r.i]]))
        assert r.f == (parsed[0] if parsed else []), repr(lines[r.i])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.text(alphabet=CSV_ALPHABET + ["\n", "\r"], max_size=30), min_size=20, max_size=80))
def test_record_splitting_agrees_with_python(spark, texts):
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, t string").select(
        "i", F.transform(csv_text.records(F.col("t")), csv_text.fields).alias("r")
    ).collect()
    for r in rows:
        expected = [rec for rec in csv.reader(io.StringIO(texts[r.i], newline="")) if rec != []]
        assert r.r == expected, repr(texts[r.i])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.text(max_size=15), min_size=30, max_size=100))
def test_payloads_agree_with_python_json(spark, names):
    import json

    from kahu.functions.notices import notification_payload

    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, p string").select(
        "i", notification_payload(F.col("p")).alias("b")
    ).collect()
    for r in rows:
        assert bytes(r.b) == json.dumps({"gcs_path": names[r.i]}).encode("utf-8"), repr(names[r.i])


FIELD_VALUES = ["0", "1", " 7", "+2", "007", "1.0", "", "abc", '"q,uoted"', '"a""b"', "Fine\t", "nan", "٣"]


@st.composite
def crash_messages(draw):
    records = []
    for _ in range(draw(st.integers(0, 6))):
        if draw(st.integers(0, 9)) == 0:
            records.append(draw(st.sampled_from(["bicycle,bridge", "BICYCLE", " bicycle"])))
            continue
        width = draw(st.sampled_from([42, 42, 42, 41, 43, 1]))
        records.append(",".join(draw(st.sampled_from(FIELD_VALUES)) for _ in range(width)))
    breaks = [draw(st.sampled_from(["\n", "\r\n", "\r", "\n\n"])) for _ in records]
    text = "".join(r + b for r, b in zip(records, breaks))
    return text.encode("utf-8") if draw(st.integers(0, 7)) else text.encode("utf-8") + b"\xff"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(crash_messages(), min_size=10, max_size=40))
def test_lenient_messages_agree_with_python(spark, payloads):
    from kahu.operators import ingest as I
    from kahu.schemas import CRASH_COLUMNS

    from brute import lenient_message, same_row

    df = spark.createDataFrame(
        [(i, None, p) for i, p in enumerate(payloads)], "message_id bigint, publish_time timestamp, payload binary"
    )
    names = [n for n, _ in CRASH_COLUMNS]
    got = {(r.message_id, r.record_no): tuple(r[n] for n in names) for r in I.parse_crash_messages_lenient(df).collect()}
    losses = {r.message_id: (r.reason, r.first_lost_record, r.lost_records) for r in I.message_rejects(df).collect()}
    expected, expected_losses = {}, {}
    for i, payload in enumerate(payloads):
        records, loss = lenient_message(payload)
        expected.update({(i, n): v for n, v in records})
        if loss:
            expected_losses[i] = loss
    assert set(got) == set(expected)
    assert all(same_row(got[k], v) for k, v in expected.items())
    assert losses == expected_losses


@st.composite
def crash_lines(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(["", "   ", "bicycle,bridge,bus", "\ufeffbicycle," + ",".join(["x"] * 41)]))
    width = draw(st.sampled_from([42, 42, 42, 41, 43]))
    return ",".join(draw(st.sampled_from(FIELD_VALUES)) for _ in range(width))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(crash_lines(), min_size=20, max_size=80))
def test_strict_lines_agree_with_python(spark, lines):
    from kahu.operators import ingest as I
    from kahu.schemas import CRASH_COLUMNS

    from brute import same_row, strict_line

    df = spark.createDataFrame([("p", i, line) for i, line in enumerate(lines)], "path string, line_no bigint, line string")
    names = [n for n, _ in CRASH_COLUMNS]
    judged = {r.line_no: r for r in I.judge_lines(df).collect()}
    assert len(judged) == len(lines)
    for i, line in enumerate(lines):
        values, rejection = strict_line(line)
        r = judged[i]
        if values is None:
            assert (r.reason, r.column_name) == rejection, repr(line)
        else:
            assert r.reason is None and same_row(tuple(r[n] for n in names), values), repr(line)
