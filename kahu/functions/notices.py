"""File notifications: JSON payloads carrying one ``gcs_path``.

Writing: the payload is ``{"gcs_path": "<uri>"}`` with one space after the
colon, ``"`` ``\\`` and the controls backspace, form feed, LF, CR and tab
written as two-character escapes, every other character outside printable
ASCII as ``\\uXXXX`` (lower-case hex, surrogate pairs beyond the basic plane),
and ``/`` unescaped. Built from column expressions; plain ASCII paths take a
direct concatenation.

Reading: Spark's JSON readers accept trailing text after a value and reject
objects with repeated keys, while notification rules need the opposite (one
value, nothing after it; the last repeated key wins). Notifications are tiny
(one per landed file), so they are classified by an Arrow-batched pandas UDF
using Python's ``json`` module.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAMED_ESCAPES = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def _hex4(cp: Column) -> Column:
    return F.concat(F.lit("\\u"), F.lpad(F.lower(F.hex(cp)), 4, "0"))


def _escape_char(c: Column) -> Column:
    cp = F.ascii(c)
    expr = None
    for raw, esc in _NAMED_ESCAPES.items():
        expr = (F if expr is None else expr).when(c == raw, F.lit(esc))
    high = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
    low = F.lit(0xDC00) + (cp - 0x10000).bitwiseAND(0x3FF)
    return (
        expr.when((cp >= 0x20) & (cp <= 0x7E), c)
        .when(cp <= 0xFFFF, _hex4(cp))
        .otherwise(F.concat(_hex4(high), _hex4(low)))
    )


def json_string_body(text: Column) -> Column:
    """``text`` escaped as the inside of a JSON string literal (ASCII only)."""
    # \z, not $: $ would also accept a final line break, which must be escaped.
    plain = text.rlike(r'^[ !#-\[\]-~]*\z')
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(chars, _escape_char), "")
    return F.when(plain, text).otherwise(escaped)


def notification_payload(gcs_path: Column) -> Column:
    """UTF-8 bytes of ``{"gcs_path": "<gcs_path>"}``."""
    body = F.concat(F.lit('{"gcs_path": "'), json_string_body(gcs_path), F.lit('"}'))
    return F.encode(body, "UTF-8")


# ---- reading ---------------------------------------------------------------

NOTICE_RESULT = T.StructType([T.StructField("reason", T.StringType()), T.StructField("gcs_path", T.StringType())])


def _strip(text: str) -> str:
    return text.strip()


def _encodes(path: str) -> bool:
    """Whether the text is valid Unicode: JSON escapes can also name half a character."""
    try:
        path.encode()
    except UnicodeEncodeError:
        return False
    return True


def _tolerant(payload: bytes | None) -> tuple[str | None, str | None]:
    if payload is None:
        return "invalid_utf8", None
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        value = json.loads(_strip(text))
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    path = value.get("gcs_path")
    if not isinstance(path, str) or path == "" or not _encodes(path):
        return "no_path", None
    return None, path


def _strict(payload: bytes | None) -> tuple[str | None, str | None]:
    if payload is None:
        return "invalid_utf8", None
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    if "gcs_path" not in value:
        return "no_path", None
    path = value["gcs_path"]
    if path is not None and not isinstance(path, str):
        path = json.dumps(path, separators=(",", ":"), ensure_ascii=False)
    return (None, path) if path is None or _encodes(path) else ("no_path", None)


def _classify(rule, payloads: pd.Series) -> pd.DataFrame:
    results = [rule(p) for p in payloads]
    return pd.DataFrame(results, columns=["reason", "gcs_path"])


@F.pandas_udf(NOTICE_RESULT)
def tolerant_notice(payloads: pd.Series) -> pd.DataFrame:
    """(reason, gcs_path): reason NULL when the payload yields a non-empty string path."""
    return _classify(_tolerant, payloads)


@F.pandas_udf(NOTICE_RESULT)
def strict_notice(payloads: pd.Series) -> pd.DataFrame:
    """(reason, gcs_path): reason NULL when the payload is an object holding gcs_path."""
    return _classify(_strict, payloads)
