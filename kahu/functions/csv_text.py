"""CSV records and fields as JVM-side column expressions.

The rules are those of a plain comma-separated dialect with double quotes:

- fields split at commas;
- a field whose first character is a double quote runs to its closing quote,
  a doubled quote inside standing for one quote, and text after the closing
  quote is kept as written up to the next comma; an unclosed quote runs to the
  end of the text;
- a quote anywhere else in a field is an ordinary character;
- a record with no characters has no fields at all.

Records inside a message end at LF, CRLF or CR outside quotes.

All of this is regular, so it is expressed with ``regexp_extract_all`` and
higher-order array functions, with possessive quantifiers so long fields
(several KB) never backtrack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoted-field body: non-quotes, then any number of (doubled quote, non-quotes).
_QBODY = '[^"]*+(?:""[^"]*+)*+'
# One field, preceded by the comma that opens it.
FIELD_PATTERN = f',("{_QBODY}"?[^,]*+|[^,]*+)'
# A raw field whose quote isn't closed.
UNCLOSED_PATTERN = f'^"{_QBODY}\\z'
# One record: fields up to an unquoted line break.
_FIELD_IN_RECORD = f'(?:"{_QBODY}"?)?[^,\\r\\n]*+'
RECORD_PATTERN = f"{_FIELD_IN_RECORD}(?:,{_FIELD_IN_RECORD})*+"
_QUOTED_HEAD = f'(?s)^"({_QBODY})'
_QUOTED_TAIL = f'(?s)^"{_QBODY}"?(.*)\\z'


def raw_fields(record: Column) -> Column:
    """The raw field texts of one record (quotes still in place)."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.when(record == "", F.array().cast("array<string>")).otherwise(fields)


def unquote(raw: Column) -> Column:
    """A raw field's value: quotes removed, doubled quotes made single."""
    head = F.replace(F.regexp_extract(raw, _QUOTED_HEAD, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(raw, _QUOTED_TAIL, 1)
    return F.when(raw.startswith('"'), F.concat(head, tail)).otherwise(raw)


def fields(record: Column) -> Column:
    """Field values of one record."""
    return F.transform(raw_fields(record), unquote)


def records(text: Column) -> Column:
    """Non-empty records of a multi-record text, in order."""
    found = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    return F.filter(found, lambda r: r != "")
