"""Column expressions that split one CSV line into fields and type them.

Two readers share the split but disagree on what a field means:

* the **lenient** reader (what Spark's CSV scan does with a declared schema):
  a quoted field loses its quotes unless it holds doubled quotes, in which
  case it is kept verbatim; empty and quoted-empty fields are NULL; an integer
  field that is not ``[+-]digits`` within 32 bits becomes NULL; missing
  trailing fields are NULL and extra ones are dropped.
* the **strict** reader (what a database bulk ``COPY ... CSV`` does): exactly
  five fields; quotes are removed and doubled quotes collapse to one; an
  unquoted empty field is NULL while a quoted empty one is the empty string;
  an integer may carry surrounding spaces and a sign but nothing else.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_COUNT = 5

# One field and the comma that ends it, read left to right from where the
# previous field ended (\G): quoted sections (a quote to the next quote, or to
# the end of the line when it is never closed) and any character but a comma
# or a quote. The line gets one extra comma so that every field ends in one. Other
# separators take the comma's place.
_FIELD = '\\G((?:"[^"]*+"|"[^"]*(?=,\\z)|[^,"])*+),'
_LENIENT_INTEGER = "^[+-]?[0-9]+\\z"
_STRICT_INTEGER = "^ *[+-]?[0-9]+ *\\z"

REFUSE_FIELD_COUNT = "field_count"
REFUSE_BAD_INTEGER = "bad_integer"
REFUSE_TOO_LONG = "value_too_long"
REFUSE_ENCODING = "invalid_utf8"
# Refusals of a line that can't be parsed, as opposed to a value that doesn't fit the table.
PARSE_REFUSALS = [REFUSE_FIELD_COUNT, REFUSE_BAD_INTEGER, REFUSE_ENCODING]


def record_text(line: Column) -> Column:
    """The line without one trailing carriage return, which is not data."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    return record_text(line) == ""


def split_fields(line: Column, separator: str = ",") -> Column:
    """Array of raw fields, split at separators outside double quotes, quotes kept.

    Lines without any double quote (nearly all) take a plain split; only
    the others pay for the quote-aware pattern.
    """
    text = record_text(line)
    quoted = F.regexp_extract_all(F.concat(text, F.lit(separator)), F.lit(_FIELD.replace(",", separator)), 1)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, separator, -1))


def field(fields: Column, position: int) -> Column:
    """Raw field at 0-based ``position``; NULL when the line is shorter."""
    return F.get(fields, position)


def _quoted(raw: Column) -> Column:
    return (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')


def _inner(raw: Column) -> Column:
    return raw.substr(F.lit(2), F.length(raw) - 2)


def lenient_text(raw: Column) -> Column:
    inner = _inner(raw)
    value = F.when(_quoted(raw) & ~inner.contains('""'), inner).otherwise(raw)
    return F.when(value != "", value)


def strict_text(raw: Column) -> Column:
    return F.when(_quoted(raw), F.regexp_replace(_inner(raw), '""', '"')).when(raw != "", raw)


def strict_int_of(text: Column) -> Column:
    """Strict integer of an already unquoted field; NULL when it is not one."""
    return F.when(text.rlike(_STRICT_INTEGER), F.trim(text).try_cast("int"))


def lenient_int_of(text: Column) -> Column:
    """Lenient integer of an already unquoted field; NULL when it is not one."""
    return F.when(text.rlike(_LENIENT_INTEGER), text.try_cast("int"))


def too_long(text: Column, limit: int) -> Column:
    """More than ``limit`` characters once trailing spaces are removed."""
    return F.coalesce(F.length(F.rtrim(text)) > limit, F.lit(False))


def cut(text: Column, limit: int) -> Column:
    """First ``limit`` characters; used once :func:`too_long` has passed."""
    return F.substring(text, 1, limit)
