"""Plain-Python statements of the record rules, used as brute-force references in tests."""

from __future__ import annotations

import csv
import io
import json
import math

import pyarrow.parquet as pq

from kahu.schemas import CRASH_COLUMNS, RESTAURANT_COLUMNS


def py_int(text):
    try:
        value = int(text)
    except (ValueError, TypeError):
        return None
    return value if -(2**63) <= value < 2**63 else None


def py_float(text):
    try:
        return float(text)
    except (ValueError, TypeError):
        return None


def convert(text, type_name):
    if type_name == "bigint":
        return py_int(text)
    if type_name == "double":
        return py_float(text)
    return text


def strict_line(line, columns=CRASH_COLUMNS):
    """(typed values, None) for a kept line, or (None, (reason, column))."""
    rows = list(csv.reader([line]))
    if not rows or len(rows[0]) != len(columns):
        return None, ("field_count", None)
    out = []
    for (name, type_name), raw in zip(columns, rows[0]):
        value = convert(raw, type_name)
        if value is None:
            return None, ("bad_number", name)
        out.append(value)
    return tuple(out), None


def lenient_message(payload: bytes):
    """([(record_no, values)], loss) for one message payload."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return [], ("invalid_utf8", None, None)
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    out = []
    for number, row in enumerate(records, 1):
        if row[0].lower() == "bicycle":
            continue
        if len(row) < len(CRASH_COLUMNS):
            return out, ("short_record", number, len(records) - number + 1)
        values = []
        for (name, type_name), raw in zip(CRASH_COLUMNS, row):
            raw = raw.strip()
            values.append(None if raw == "" else convert(raw, type_name))
        out.append((number, tuple(values)))
    return out, None


def tolerant_path(payload: bytes):
    try:
        value = json.loads(payload.decode("utf-8").strip())
    except (UnicodeDecodeError, ValueError):
        return None
    if isinstance(value, dict) and isinstance(value.get("gcs_path"), str) and value["gcs_path"]:
        return value["gcs_path"]
    return None


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def same_row(a, b) -> bool:
    return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))


def restaurant_snapshot(data_dir):
    """Per restaurant, the kept record of the latest listed file (then line, then path)."""
    files = {f"gs://{r['bucket']}/{r['name']}": r["updated"] for r in pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()}
    best = {}
    for row in pq.read_table(f"{data_dir}/restaurant_csv_lines.parquet").to_pylist():
        values, _ = strict_line(row["line"], RESTAURANT_COLUMNS)
        if values is None or row["path"] not in files:
            continue
        key = (files[row["path"]], row["line_no"], row["path"])
        rid = values[0]
        if rid not in best or key > best[rid][0]:
            best[rid] = (key, values + (row["path"],))
    return {rid: v for rid, (_, v) in best.items()}
