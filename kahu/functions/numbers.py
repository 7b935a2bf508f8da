"""Number syntax of the landed CSV text, as JVM-side column expressions.

Integers: optional sign and decimal digits of any script, single underscores
allowed between digits, surrounding white space ignored, and the value must fit
a signed 64-bit integer. Doubles: the same with an optional fraction and
exponent, or ``nan``, ``inf`` or ``infinity`` in any case. Anything else does
not convert (``1.0`` is not an integer; ``1d``, ``0x1p3`` and ``1__0`` are not
numbers at all).

Spark's casts accept a wider syntax (Java suffixes, hex floats) and only ASCII
digits, so each value is first checked against an explicit pattern, its digits
mapped to ASCII, its underscores and padding removed, and only then cast with
``try_cast``.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scan_code_points() -> tuple[str, str, list[int]]:
    """One pass over Unicode: every non-ASCII decimal digit (category Nd) with its
    ASCII value, and every character ``str.isspace`` accepts."""
    src, dst, spaces = [], [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if ch.isspace():
            spaces.append(cp)
        elif cp >= 128:
            value = unicodedata.decimal(ch, None)
            if value is not None:
                src.append(ch)
                dst.append(str(value))
    return "".join(src), "".join(dst), spaces


def _white_space_class(spaces: list[int], exclude: range = range(0)) -> str:
    """A regex class of the given white-space code points, less ``exclude``."""
    return "[" + "".join(f"\\x{{{cp:X}}}" for cp in spaces if cp not in exclude) + "]"


DIGITS_FROM, DIGITS_TO, _SPACES = _scan_code_points()
# White space around text values.
WS = _white_space_class(_SPACES)
# White space around numbers: the same less the four information separators
# U+001C..U+001F, which number syntax does not treat as padding.
NUMBER_WS = _white_space_class(_SPACES, exclude=range(0x1C, 0x20))

_D = "[0-9]+(?:_[0-9]+)*"
_NW = NUMBER_WS
INTEGER_PATTERN = f"^{_NW}*[+-]?{_D}{_NW}*\\z"
DOUBLE_PATTERN = (
    f"^{_NW}*[+-]?(?:(?:{_D}(?:\\.(?:{_D})?)?|\\.{_D})(?:[eE][+-]?{_D})?|(?i:nan|inf|infinity)){_NW}*\\z"
)
NAN_PATTERN = f"^{_NW}*[+-]?(?i:nan){_NW}*\\z"
WHITE_SPACE = "".join(map(chr, _SPACES))
_NUMBER_STRIP = f"^{_NW}+|{_NW}+\\z"


def ascii_digits(text: Column) -> Column:
    return F.translate(text, DIGITS_FROM, DIGITS_TO)


def _compact(text: Column) -> Column:
    """Padding and digit-group underscores removed (only valid once the pattern matched)."""
    return F.regexp_replace(F.regexp_replace(text, _NUMBER_STRIP, ""), "_", "")


# Plain ASCII forms that Spark's cast reads exactly as the rules above do; most
# values take this path and skip the general pattern. Patterns end in \z, not $,
# since $ also matches before a final line break.
_PLAIN_INTEGER = "^[+-]?[0-9]{1,18}\\z"
_PLAIN_DOUBLE = "^[+-]?[0-9]{1,15}(?:\\.[0-9]{1,15})?\\z"


def to_bigint(text: Column) -> Column:
    """The integer value of ``text``, or NULL when it does not convert."""
    t = ascii_digits(text)
    general = F.when(t.rlike(INTEGER_PATTERN), _compact(t).try_cast("bigint"))
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint")).otherwise(general).cast("bigint")


def to_double(text: Column) -> Column:
    """The double value of ``text``, or NULL when it does not convert."""
    t = ascii_digits(text)
    general = (
        F.when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(t.rlike(DOUBLE_PATTERN), _compact(t).try_cast("double"))
    )
    return F.when(text.rlike(_PLAIN_DOUBLE), text.try_cast("double")).otherwise(general).cast("double")


def convert(text: Column, type_name: str) -> Column:
    if type_name == "bigint":
        return to_bigint(text)
    if type_name == "double":
        return to_double(text)
    return text


def strip_white_space(text: Column) -> Column:
    """Surrounding Unicode white space removed (tabs and no-break spaces included)."""
    return F.btrim(text, F.lit(WHITE_SPACE))
