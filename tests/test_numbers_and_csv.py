"""Number syntax and CSV splitting against Python's own int/float and csv module."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from kahu.functions import csv_text, numbers

from brute import py_float, py_int, same

NUMBER_TEXTS = [
    "0", "7", " 7", "7 ", "+7", "-7", "007", "1_000", "1__000", "_1", "1_", "1.0", "1.", ".5", "1e3", "1E+3",
    "1e", "e3", "nan", "NaN", "-nan", "+inf", "-Infinity", "infinity", "inf5", "1d", "1f", "0x10", "0x1p3",
    "١٢٣", "٣.٥", "𝟗", " 7 ", "\t42\n", " 7", "9223372036854775807", "9223372036854775808",
    "-9223372036854775808", "-9223372036854775809", "", " ", "abc", "12abc", "1 2", "+-1", "--1", "1e400",
    "0.1_5", "1_0.5", "1.5e1_0", "\x1c5\x1d", "٣_٤", "7\x85", "7\n", "7\u2028", "1.5\r",
]


@pytest.mark.parametrize("text", NUMBER_TEXTS)
def test_numbers_follow_python(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        numbers.to_bigint(F.col("t")).alias("i"), numbers.to_double(F.col("t")).alias("d")
    ).first()
    assert row.i == py_int(text)
    assert same(row.d, py_float(text))


# Made-up CSV lines for the test, including odd quoting.
CSV_LINES = [
    "a,b,c",
    "",
    " ",
    ",",
    ",,",
    'a,"b,c",d',
    '"HIGH ST, ""OLD"" END",x',
    '"unterminated, quote',
    '"ab"cd,e',
    'ab"cd,"e"',
    ' "lead space",x',
    '"",""',
    '"a""",b',
    '"x"y"z",w',
    "Fine\t,  padded  ,",
    "ĀPUNE CRES,MAASHVEL PDE,Ōtaki",
]


@pytest.mark.parametrize("line", CSV_LINES)
def test_fields_follow_python_csv(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(csv_text.fields(F.col("line")).alias("f")).first().f
    rows = list(csv.reader([line]))
    expected = rows[0] if rows else []
    assert got == expected


# Made-up multi-record payload texts for the test.
PAYLOADS = [
    "a,b\r\nc,d\r\n",
    "a,b\n\nc,d",
    "a,b\rc,d",
    '"x\ny",z\nq',
    "\n\n",
    "",
    'a,"open\nquote',
    "only",
]


@pytest.mark.parametrize("text", PAYLOADS)
def test_records_follow_python_csv(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(
        F.transform(csv_text.records(F.col("t")), csv_text.fields).alias("r")
    ).first().r
    expected = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    assert got == expected
