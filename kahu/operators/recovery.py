"""Crash records that the strict line check rejects, put together again and cleaned.

A line break inside a quoted field splits a record over several lines, and the strict check
judges each line alone. Here a rejected line that ends inside a quoted field is joined with the
lines after it until the quote is closed. If a valid line or the end of the file comes first,
the quote was a mistake: that one line is given up, and the next starts afresh.

Whether a line starts inside a quoted field depends on all lines before it. But a line can only
keep that state, set it, clear it or turn it round, so running totals tell it, and a large file
is scanned in blocks side by side (``kahu.operators.running``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kahu.functions import csv_text
from kahu.functions.numbers import WS, strip_white_space
from kahu.operators import ingest as I
from kahu.operators.running import running
from kahu.schemas import CRASH_COLUMN_NAMES, CRASH_COLUMNS
from kahu.sources.tables import write_stage

#: Lines of a file scanned by one task.
BLOCK_LINES = 1_000_000
UNCLOSED, SHORT = "unclosed_quote", "field_count"
HEADER_PADDING = f"^(?:{WS}|\\x{{FEFF}})+"


def ends_quoted(text: Column) -> Column:
    """Whether a text ends inside a quoted field."""
    raw = csv_text.raw_fields(text)
    return F.coalesce(F.get(raw, F.size(raw) - 1).rlike(csv_text.UNCLOSED_PATTERN), F.lit(False))


def _blocks() -> Column:
    return F.floor(F.col("line_no") / BLOCK_LINES)


def record_starts(lines: DataFrame) -> DataFrame:
    """Rejected lines with the number of the line that their record starts with, and whether it is unclosed.

    ``lines`` has path, line_no, kept, opens (ends inside a quoted field if it starts outside
    one) and closes (ends outside if it starts inside).
    """
    ahead = running(
        lines,
        ["path"],
        "line_no",
        _blocks(),
        {"next_close": ("min", F.when(F.col("closes"), F.col("line_no"))), "next_kept": ("min", F.when(F.col("kept"), F.col("line_no")))},
        backwards=True,
    )
    closed = F.col("next_close").isNotNull() & (F.col("next_kept").isNull() | (F.col("next_close") < F.col("next_kept")))
    # A quote is closed before the next valid line, so valid lines change nothing from here on.
    rejected = ahead.filter("NOT kept").select(
        "path", "line_no", "closes", (F.col("opens") & closed).alias("sets"), (F.col("opens") & ~closed).alias("unclosed")
    )
    turned = running(rejected, ["path"], "line_no", _blocks(), {"turns": ("sum", (F.col("sets") & F.col("closes")).cast("bigint"))})
    fixed = F.when(F.col("sets") != F.col("closes"), F.struct("line_no", "sets", "turns"))
    known = running(turned, ["path"], "line_no", _blocks(), {"fixed": ("max", fixed)})
    odd = (F.coalesce("turns", F.lit(0)) - F.coalesce("fixed.turns", F.lit(0))) % 2 == 1
    inside = F.coalesce("fixed.sets", F.lit(False)) != odd
    placed = known.select("path", "line_no", (F.col("unclosed") & ~inside).alias("unclosed"), F.when(~inside, F.col("line_no")).alias("own"))
    started = running(placed, ["path"], "line_no", _blocks(), {"earlier": ("max", F.col("own"))})
    return started.select("path", "line_no", "unclosed", F.coalesce("own", "earlier").alias("start"))


def joined_records(lines: DataFrame) -> DataFrame:
    """Every record of rejected lines: path, line_no (its first), line_count, text and unclosed."""
    judged = I.judge_lines(lines).select("path", "line_no", "line", F.col("reason").isNull().alias("kept"))
    told = write_stage(
        judged.select(
            "path",
            "line_no",
            "kept",
            F.when(~F.col("kept"), F.col("line")).alias("line"),
            (~F.col("kept") & ends_quoted(F.col("line"))).alias("opens"),
            (~F.col("kept") & ~ends_quoted(F.concat(F.lit('"'), F.col("line")))).alias("closes"),
        ),
        "judged-lines",
    )
    starts = record_starts(told.drop("line"))
    texts = told.filter("NOT kept").select("path", "line_no", "line").join(starts, ["path", "line_no"])
    grouped = texts.groupBy("path", "start").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"), F.max("unclosed").alias("unclosed"))
    text = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    return grouped.select("path", F.col("start").alias("line_no"), F.size("parts").cast("bigint").alias("line_count"), text.alias("text"), "unclosed")


def recover(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The recovered crash records, and the ones given up with their reason.

    Recovered: path, line_no, line_count and the crash columns, cleaned like records inside
    messages. Given up: path, line_no, line_count, reason, text. Blank records and headers are
    in neither.
    """
    records = joined_records(lines).filter(strip_white_space(F.col("text")) != "")
    split = write_stage(records.withColumn("fields", csv_text.fields(F.col("text"))), "joined-records")
    first = strip_white_space(F.regexp_replace(F.get("fields", F.lit(0)), HEADER_PADDING, ""))
    content = split.filter(F.col("unclosed") | (F.lower(first) != I.HEADER_FIRST_FIELD))
    reason = F.when(F.col("unclosed"), UNCLOSED).when(F.size("fields") < len(CRASH_COLUMNS), SHORT)
    told = content.withColumn("reason", reason)
    keep = ("path", "line_no", "line_count")
    usable = told.filter("reason IS NULL").select(*keep, F.array("fields").alias("_records"), F.lit(0).alias("_cut"))
    recovered = I.message_records(usable, keep=keep).select(*keep, *CRASH_COLUMN_NAMES)
    return recovered, told.filter("reason IS NOT NULL").select(*keep, "reason", "text")
