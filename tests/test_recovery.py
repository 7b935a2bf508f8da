"""Recovered crash lines against a reader that takes each file line by line."""

import random

import pyarrow.parquet as pq
import pytest

from kahu.operators import recovery as V
from kahu.schemas import CRASH_COLUMNS
from kahu.sources.tables import read_table

from brute import convert, same_row, strict_line


def split_fields(text):
    """Field values of a text, and whether it ends inside a quoted field."""
    fields, at = [], 0
    while True:
        value, quoted = "", at < len(text) and text[at] == '"'
        if quoted:
            at += 1
            while at < len(text):
                if text[at] != '"':
                    value, at = value + text[at], at + 1
                elif text[at : at + 2] == '""':
                    value, at = value + '"', at + 2
                else:
                    break
            if at >= len(text):
                return [*fields, value], True
            at += 1
        end = text.find(",", at)
        value += text[at:] if end < 0 else text[at:end]
        fields.append(value)
        if end < 0:
            return fields, False
        at = end + 1


def expected(rows):
    """(recovered, given up) of (path, line_no, line) rows."""
    files = {}
    for path, number, line in rows:
        files.setdefault(path, []).append((number, line))
    found, lost = {}, {}
    for path, lines in files.items():
        lines.sort()
        kept = [strict_line(line)[1] is None for _, line in lines]
        i = 0
        while i < len(lines):
            if kept[i]:
                i += 1
                continue
            text, j = lines[i][1], i
            while split_fields(text)[1] and j + 1 < len(lines) and not kept[j + 1]:
                j += 1
                text += "\n" + lines[j][1]
            if split_fields(text)[1]:
                lost[path, lines[i][0]] = "unclosed_quote"
                i += 1
                continue
            fields = split_fields(text)[0]
            if text.strip() and fields[0].strip("﻿ \t").lower() != "bicycle":
                if len(fields) < 42:
                    lost[path, lines[i][0]] = "field_count"
                else:
                    values = [convert(f.strip() or None, t) if f.strip() else None for f, (_, t) in zip(fields, CRASH_COLUMNS)]
                    found[path, lines[i][0]] = (j - i + 1, *values)
            i = j + 1
    return found, lost


def check(lines, rows):
    recovered, given_up = V.recover(lines)
    found, lost = expected(rows)
    got = {(r.path, r.line_no): tuple(r)[2:] for r in recovered.collect()}
    assert got.keys() == found.keys()
    assert all(same_row(got[k], found[k]) for k in found)
    assert {(r.path, r.line_no): r.reason for r in given_up.collect()} == lost
    return found, lost


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_recovered_lines(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = [(r["path"], r["line_no"], r["line"]) for r in pq.read_table(f"{data_dir}/crash_csv_lines.parquet").to_pylist()]
    found, lost = check(read_table(spark, data_dir, "crash_csv_lines"), rows)
    assert any(values[0] > 1 for values in found.values()) and lost


def test_quotes_in_any_order_across_blocks(spark, monkeypatch):
    # Made-up lines that open, close or turn round a quoted field, few enough per block to cross many.
    monkeypatch.setattr(V, "BLOCK_LINES", 3)
    rng = random.Random(8)
    valid = ",".join("1" if t == "bigint" else "0.5" if t == "double" else "x" for _, t in CRASH_COLUMNS)
    pieces = [valid, valid.replace("x", '"a', 1), 'b"' + ",y" * 41, '"', 'c",d,"e', "", "  ", '"f""', "g", "﻿Bicycle,h", valid + ",9", '""']
    weights = [1, 3, 3, 1, 2, 1, 1, 1, 2, 1, 2, 1]
    rows = [(f"file{f}", n, line) for f in range(40) for n, line in enumerate(rng.choices(pieces, weights, k=rng.randrange(1, 25)), 1)]
    found, lost = check(spark.createDataFrame(rows, "path string, line_no bigint, line string").repartition(7), rows)
    assert max(v[0] for v in found.values()) > 3 and len(lost) > 20
