"""Validation and cleaning of landed crash and restaurant records.

Every job here is a narrow DataFrame-to-DataFrame transformation (no shuffle
beyond the redelivery de-duplication of messages), usable on a batch table or
inside a streaming query.

Strict line check (crash and restaurant files): each line is parsed alone; it
is kept only with exactly the schema's field count and every numeric field
converting; strings stay verbatim. Headers fail conversion, so no valid line is
ever dropped as a header. Rejected lines are reported with a reason
(``field_count`` or ``bad_number``) and the first failing column.

Lenient message check (crash records inside messages): a payload that is not
valid UTF-8 yields nothing; records are split at unquoted line breaks, empty
ones skipped, header records (first field ``bicycle`` in any case) skipped;
fields are trimmed, blanks and failed conversions become NULL, extra fields are
ignored, and a short record ends the message, losing it and every later record.

Expensive per-line values (the field array, the typed struct) are produced by
a one-element ``inline`` generator, which Catalyst cannot inline into later
filters, so each line is split and converted exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kahu.functions import csv_text, numbers
from kahu.functions.notices import strict_notice, tolerant_notice
from kahu.schemas import CRASH_COLUMNS, RESTAURANT_COLUMNS


def _once(df: DataFrame, keep: list[str], **cols: Column) -> DataFrame:
    """Evaluate ``cols`` once per row, as generator output."""
    packed = F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))
    return df.select(*keep, F.inline(packed))


# ---- strict lines -----------------------------------------------------------

# Conversions per generator: small enough that each generated method stays
# within the JVM's method size limit, so the stage keeps whole-stage codegen.
CONVERSIONS_PER_STEP = 8


def _convert_in_chunks(df: DataFrame, keep: list[str], typed: dict[str, Column], carry: str) -> DataFrame:
    """Evaluate the typed columns a few at a time, carrying the field array ``carry`` along."""
    names = list(typed)
    done: list[str] = []
    for start in range(0, len(names), CONVERSIONS_PER_STEP):
        chunk = names[start : start + CONVERSIONS_PER_STEP]
        last = start + CONVERSIONS_PER_STEP >= len(names)
        carried = [*keep, *done] + ([] if last else [carry])
        df = _once(df, carried, **{n: typed[n] for n in chunk})
        done += chunk
    return df


def judge_lines(lines: DataFrame, columns: list[tuple[str, str]] = CRASH_COLUMNS, keep: tuple[str, ...] = ("path", "line_no", "line")) -> DataFrame:
    """Every line with its typed columns, ``reason`` and ``column_name``.

    ``reason`` is NULL for a kept line, ``field_count`` when the line does not
    have exactly ``len(columns)`` fields (an empty line has none), else
    ``bad_number``; ``column_name`` names the first numeric column that does
    not convert.
    """
    keep = list(keep)
    split = _once(lines, keep, _v=csv_text.fields(F.col("line")))
    typed = {"_n": F.size("_v")}
    typed.update({name: numbers.convert(F.get(F.col("_v"), i), t) for i, (name, t) in enumerate(columns)})
    converted = _convert_in_chunks(split, keep, typed, carry="_v")
    numeric = [n for n, t in columns if t != "string"]
    first_bad = F.coalesce(*[F.when(F.col(n).isNull(), F.lit(n)) for n in numeric])
    whole = F.col("_n") == len(columns)
    reason = F.when(~whole, F.lit("field_count")).when(first_bad.isNotNull(), F.lit("bad_number"))
    return converted.select(
        *keep,
        *[n for n, _ in columns],
        reason.alias("reason"),
        F.when(whole, first_bad).alias("column_name"),
    )


def kept_lines(judged: DataFrame, columns: list[tuple[str, str]] = CRASH_COLUMNS, ids: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    return judged.filter(F.col("reason").isNull()).select(*ids, *[n for n, _ in columns])


def rejected_lines(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select("path", "line_no", "reason", "column_name", "line")


def parse_crash_lines_strict(lines: DataFrame) -> DataFrame:
    """Kept crash lines: path, line_no and the 42 typed crash columns."""
    return kept_lines(judge_lines(lines, CRASH_COLUMNS))


def crash_line_rejects(lines: DataFrame) -> DataFrame:
    """Rejected crash lines: path, line_no, reason, column_name, line."""
    return rejected_lines(judge_lines(lines, CRASH_COLUMNS))


def parse_restaurant_lines(lines: DataFrame) -> DataFrame:
    """Kept restaurant lines: path, line_no and the seven typed restaurant columns."""
    return kept_lines(judge_lines(lines, RESTAURANT_COLUMNS), RESTAURANT_COLUMNS)


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines and distinct files per reason and failing column."""
    out = rejects.groupBy("reason", "column_name").agg(
        F.count(F.lit(1)).alias("rejected_lines"), F.countDistinct("path").alias("files")
    )
    return out.orderBy(F.col("rejected_lines").desc(), F.col("reason").asc(), F.col("column_name").asc_nulls_first())


# ---- lenient messages -------------------------------------------------------

HEADER_FIRST_FIELD = "bicycle"


def distinct_messages(messages: DataFrame, keys: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """One row per message: redeliveries are copies of the same row.

    Only keys are shuffled to find the repeated ones; messages delivered once
    pass through without moving their payloads, and only the copies of
    repeated keys are shuffled to keep one. The repeated keys come out of a
    shuffle, so adaptive execution broadcasts them into the two key joins only
    when their measured size is small.
    """
    keys = list(keys)
    repeated = messages.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d")).filter(F.col("_d") > 1).select(*keys)
    once = messages.join(repeated, keys, "left_anti")
    copies = messages.join(repeated, keys, "left_semi").dropDuplicates(keys)
    return once.unionByName(copies)


def _is_header(fields: Column) -> Column:
    return F.coalesce(F.lower(F.get(fields, 0)) == HEADER_FIRST_FIELD, F.lit(False))


def split_messages(messages: DataFrame, keep: tuple[str, ...] = ("message_id",), width: int = len(CRASH_COLUMNS)) -> DataFrame:
    """Per message: ``_utf8`` validity, ``_records`` (field arrays), ``_cut`` (1-based
    position of the first short non-header record, 0 if none)."""
    keep = list(keep)
    text = F.col("payload").cast("string")
    valid = F.is_valid_utf8(text)
    recs = F.when(valid, F.transform(csv_text.records(text), csv_text.fields)).otherwise(
        F.array().cast("array<array<string>>")
    )
    split = _once(messages, keep, _utf8=valid, _records=recs)
    short = F.transform(F.col("_records"), lambda f: (F.size(f) < width) & ~_is_header(f))
    return split.select(*keep, "_utf8", "_records", F.array_position(short, True).alias("_cut"))


def message_records(
    split: DataFrame,
    columns: list[tuple[str, str]] = CRASH_COLUMNS,
    keep: tuple[str, ...] = ("message_id",),
    short_ends_message: bool = True,
) -> DataFrame:
    """The records a message yields: ``record_no`` and the typed, trimmed columns.

    By default a short record ends its message; with ``short_ends_message=False``
    only the short records themselves are dropped and later records still load.
    """
    keep = list(keep)
    if short_ends_message:
        usable = F.when(F.col("_cut") > 0, F.slice("_records", 1, F.col("_cut") - 1)).otherwise(F.col("_records"))
    else:
        usable = F.col("_records")
    width = len(columns)
    exploded = split.select(*keep, F.posexplode(usable).alias("_pos", "_f")).filter(~_is_header(F.col("_f")))
    if not short_ends_message:
        exploded = exploded.filter(F.size("_f") >= width)
    typed = {"record_no": (F.col("_pos") + 1).cast("bigint")}
    for i, (name, type_name) in enumerate(columns):
        value = F.nullif(numbers.strip_white_space(F.get(F.col("_f"), i)), F.lit(""))
        typed[name] = numbers.convert(value, type_name)
    return _convert_in_chunks(exploded, keep, typed, carry="_f")


def parse_crash_messages_lenient(messages: DataFrame, short_ends_message: bool = True) -> DataFrame:
    """message_id, record_no and the 42 crash columns of every yielded record."""
    return message_records(split_messages(distinct_messages(messages)), short_ends_message=short_ends_message)


def message_losses(split: DataFrame, keep: tuple[str, ...] = ("message_id",)) -> DataFrame:
    """Messages that lose records: invalid UTF-8, or records cut at a short one."""
    reason = F.when(~F.col("_utf8"), F.lit("invalid_utf8")).when(F.col("_cut") > 0, F.lit("short_record"))
    lost = F.when(F.col("_cut") > 0, F.size("_records") - F.col("_cut") + 1)
    return split.select(
        *keep,
        reason.alias("reason"),
        F.when(F.col("_utf8") & (F.col("_cut") > 0), F.col("_cut")).cast("bigint").alias("first_lost_record"),
        lost.cast("bigint").alias("lost_records"),
    ).filter(F.col("reason").isNotNull())


def message_rejects(messages: DataFrame) -> DataFrame:
    """Per distinct message that loses records: reason, first lost record, records lost."""
    return message_losses(split_messages(distinct_messages(messages)))


# ---- notifications ----------------------------------------------------------

CRASH_TOPIC = "crash-files"
RESTAURANT_TOPIC = "restaurant-files"


def topic_notices(notices: DataFrame, topic: str) -> DataFrame:
    """Distinct notices of one topic (a redelivery is the same (topic, message_id))."""
    return notices.filter(F.col("topic") == topic).dropDuplicates(["topic", "message_id"])


def classify_tolerant(notices: DataFrame) -> DataFrame:
    """Each notice with the tolerant rules' verdict: ``reason`` (NULL if usable) and ``gcs_path``."""
    return _once(notices, ["message_id", "publish_time", "payload"], _r=tolerant_notice(F.col("payload"))).select(
        "message_id", "publish_time", "payload", "_r.reason", "_r.gcs_path"
    )


def extract_paths_tolerant(notices: DataFrame) -> DataFrame:
    """message_id, publish_time, gcs_path of every usable crash-file notice; bad ones dropped."""
    classified = classify_tolerant(notices)
    return classified.filter(F.col("reason").isNull()).select("message_id", "publish_time", "gcs_path")


def notice_rejects(notices: DataFrame) -> DataFrame:
    """Crash-file notices the tolerant rules drop: message_id, reason, payload."""
    classified = classify_tolerant(notices)
    return classified.filter(F.col("reason").isNotNull()).select("message_id", "reason", "payload")


def extract_paths_strict(notices: DataFrame) -> DataFrame:
    """message_id, publish_time, gcs_path of every restaurant-file notice.

    A payload that is not one JSON object holding ``gcs_path`` fails the query.
    """
    classified = _once(notices, ["message_id", "publish_time"], _r=strict_notice(F.col("payload")))
    checked = F.when(
        F.col("_r.reason").isNotNull(),
        F.raise_error(F.concat(F.lit("invalid notification "), F.col("message_id").cast("string"), F.lit(": "), F.col("_r.reason"))),
    ).otherwise(F.col("_r.gcs_path"))
    return classified.select("message_id", "publish_time", checked.cast("string").alias("gcs_path"))
