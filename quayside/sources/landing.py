"""Stored CSV objects as Spark relations.

The landing bucket is described by two tables: a listing (``object_key``,
``bucket``, ``arrived_at``, ...) and the objects' lines (``object_key``,
``line_no``, ``line``). An object is its lines in ``line_no`` order, and its
first line is the header. The functions here read one object or all of them,
split off the headers, and parse the data lines by the lenient or the strict
rules of :mod:`quayside.functions.csv_fields`.

All work is distributed: an object is never gathered into one task, so one
object holding a third of all lines still spreads over the cluster.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions import csv_fields as cf
from quayside.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small

SOURCE_NAMES = schemas.SOURCE.fieldNames()
_URI = re.compile(r"^s3[an]?://([^/]+)/(.+)$")


class ObjectNotFound(LookupError):
    """The listing has no object with exactly this bucket and key."""


class ScanRefused(ValueError):
    """A strict read met a line it does not accept."""

    def __init__(self, object_key: str, line_no: int, reason: str):
        super().__init__(f"{object_key}: line {line_no} refused ({reason})")
        self.object_key, self.line_no, self.reason = object_key, line_no, reason


def split_uri(uri: str) -> tuple[str, str]:
    """``s3://bucket/key`` -> ``(bucket, key)``."""
    match = _URI.match(uri)
    if not match:
        raise ObjectNotFound(f"not an object URI: {uri!r}")
    return match.group(1), match.group(2)


def object_uri(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)


def require_object(objects: DataFrame, bucket: str, key: str) -> None:
    """Raise :class:`ObjectNotFound` unless the listing holds ``bucket``/``key`` exactly."""
    hit = objects.filter((F.col("bucket") == bucket) & (F.col("object_key") == key)).limit(1)
    if hit.count() == 0:
        raise ObjectNotFound(f"s3://{bucket}/{key} is not in the listing")


def scan_object_store(
    lines: DataFrame,
    objects: DataFrame,
    bucket: str | None = None,
    key: str | None = None,
    uri: str | None = None,
) -> DataFrame:
    """Lines of one stored object, header included, as ``(line_no, line)``.

    The object is named by ``bucket`` and ``key`` or by ``uri``; case
    matters and a missing object raises. The filter on ``object_key`` is
    pushed into the scan, and the lines stay split across tasks.
    """
    if uri is not None:
        bucket, key = split_uri(uri)
    if bucket is None or key is None:
        raise ValueError("name the object by bucket and key, or by URI")
    require_object(objects, bucket, key)
    return object_lines(lines, key).select("line_no", "line")


def object_lines(lines: DataFrame, key: str) -> DataFrame:
    return lines.filter(F.col("object_key") == key)


def with_header_flag(lines: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``is_header``: true on each object's line with the smallest ``line_no``.

    The per-object minimum is a partial aggregate (a tiny shuffle), joined
    back by broadcast when the number of objects is within the bound.
    """
    firsts = lines.groupBy("object_key").agg(F.min("line_no").alias("_header_no"))
    firsts = broadcast_if_small(firsts, max_broadcast_rows)
    return (
        lines.join(firsts, "object_key")
        .withColumn("is_header", F.col("line_no") == F.col("_header_no"))
        .drop("_header_no")
    )


def data_lines(
    lines: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, header_no: int | None = None
) -> DataFrame:
    """All lines but each object's header.

    Where every object's first line has the same number, ``header_no`` saves looking for it.
    """
    if header_no is not None:
        return lines.filter(F.col("line_no") != header_no)
    return with_header_flag(lines, max_broadcast_rows).filter(~F.col("is_header")).drop("is_header")


RAW = [f"_r{i}" for i in range(cf.FIELD_COUNT)]
STRICT_TEXT = [f"_s{i}" for i in range(cf.FIELD_COUNT)]
LENIENT_TEXT = [f"_l{i}" for i in range(cf.FIELD_COUNT)]
_TEXT_FIELDS = (0, 1)
_INT_FIELDS = (2, 3, 4)


def fence(df: DataFrame) -> DataFrame:
    """The same rows, passed through a one-row generator (``inline`` of a one-element array).

    Catalyst pushes a filter below the projections that compute its columns
    by inlining their expressions. On the CSV parse that would re-run the
    field rules (and the split) inside one predicate, a method too large for
    the JVM's just-in-time compiler, so it would run interpreted. Catalyst
    does not push filters below a generator, so after a fence every parsed
    value is computed once per line, by compiled code, whatever is filtered
    later.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def split_line(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_n`` (the field count), ``_r0`` .. ``_r4`` (the raw fields, NULL when missing) and ``_utf8``.

    ``_utf8`` tells whether the line's bytes are valid UTF-8; in the fields, bytes that aren't
    have been replaced.

    The parse is built in stages (raw fields, then unquoted texts, then
    integers and verdicts), each a projection over the previous one and each
    fenced (:func:`fence`), so every field rule is evaluated once per line.
    """
    split = fence(df.withColumns({"_f": cf.split_fields(F.col(line)), "_utf8": F.is_valid_utf8(line)}))
    return split.withColumns({"_n": F.size("_f"), **{r: cf.field(F.col("_f"), i) for i, r in enumerate(RAW)}}).drop("_f")


def with_strict(df: DataFrame, code_limit: int | None = None) -> DataFrame:
    """On a :func:`split_line` frame: strict texts ``_s*``, integers ``_sv*`` and ``refusal``."""
    df = df.withColumns({s: cf.strict_text(F.col(r)) for r, s in zip(RAW, STRICT_TEXT)})
    df = df.withColumns({f"_sv{i}": cf.strict_int_of(F.col(STRICT_TEXT[i])) for i in _INT_FIELDS})
    bad_int = F.lit(False)
    for i in _INT_FIELDS:
        bad_int = bad_int | (F.col(STRICT_TEXT[i]).isNotNull() & F.col(f"_sv{i}").isNull())
    reason = (
        F.when(F.col("_n") != cf.FIELD_COUNT, F.lit(cf.REFUSE_FIELD_COUNT))
        .when(~F.col("_utf8"), F.lit(cf.REFUSE_ENCODING))
        .when(bad_int, F.lit(cf.REFUSE_BAD_INTEGER))
    )
    if code_limit is not None:
        long_code = cf.too_long(F.col(STRICT_TEXT[0]), code_limit) | cf.too_long(F.col(STRICT_TEXT[1]), code_limit)
        reason = reason.when(long_code, F.lit(cf.REFUSE_TOO_LONG))
    return fence(df.withColumn("refusal", reason))


def with_lenient(df: DataFrame) -> DataFrame:
    """On a :func:`split_line` frame: lenient texts ``_l*`` and integers ``_lv*``."""
    df = df.withColumns({t: cf.lenient_text(F.col(r)) for r, t in zip(RAW, LENIENT_TEXT)})
    return fence(df.withColumns({f"_lv{i}": cf.lenient_int_of(F.col(LENIENT_TEXT[i])) for i in _INT_FIELDS}))


def strict_values(names: list[str] = SOURCE_NAMES) -> list:
    """Typed strict values of a :func:`with_strict` frame, named ``names``."""
    cols = [F.col(STRICT_TEXT[i]) for i in _TEXT_FIELDS] + [F.col(f"_sv{i}") for i in _INT_FIELDS]
    return [c.alias(n) for c, n in zip(cols, names)]


def lenient_values(names: list[str] = SOURCE_NAMES) -> list:
    cols = [F.col(LENIENT_TEXT[i]) for i in _TEXT_FIELDS] + [F.col(f"_lv{i}") for i in _INT_FIELDS]
    return [c.alias(n) for c, n in zip(cols, names)]


def lenient_rows(df: DataFrame, keep: list[str] | None = None, line: str = "line") -> DataFrame:
    """Lenient parse of data lines: ``keep`` columns plus the five source fields.

    Blank lines yield no row.
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != line]
    parsed = with_lenient(split_line(df.filter(~cf.is_blank(F.col(line))), line))
    return parsed.select(*keep, *lenient_values())


def strict_rows(
    df: DataFrame,
    keep: list[str] | None = None,
    line: str = "line",
    code_limit: int | None = None,
) -> DataFrame:
    """Strict parse of data lines: ``keep``, the five source fields and ``refusal``.

    ``refusal`` is NULL on accepted lines; on refused lines the typed fields
    are meaningless. Blank lines are kept (and refused).
    """
    keep = list(keep) if keep is not None else [c for c in df.columns if c != line]
    parsed = with_strict(split_line(df, line), code_limit)
    return parsed.select(*keep, *strict_values(), "refusal")


def require_accepted(rows: DataFrame) -> DataFrame:
    """The rows of :func:`strict_rows`; the job that computes them fails if it meets a refused one."""
    said = F.format_string("%s: line %d refused (%s)", "object_key", "line_no", "refusal")
    return rows.where(F.when(F.col("refusal").isNull(), True).otherwise(F.raise_error(said).cast("boolean")))


def first_refusal(rows: DataFrame) -> tuple[str, int, str] | None:
    """(object_key, line_no, reason) of the smallest refused line, or None.

    One aggregate over every field of every line: the refusal depends on all
    five fields, so no column can be pruned away before it is checked.
    """
    refused = rows.filter(F.col("refusal").isNotNull())
    first = refused.agg(F.min(F.struct("object_key", "line_no", "refusal")).alias("f")).first()
    if first is None or first["f"] is None:
        return None
    f = first["f"]
    return f["object_key"], f["line_no"], f["refusal"]


def scan_csv_schema(object_lines_df: DataFrame) -> DataFrame:
    """Lenient read of one object's lines into the declared five-field schema.

    The header (first line) is skipped whatever it says, fields bind by
    position and bad values become NULL; the declared schema is used, never
    inference.
    """
    rows = lenient_rows(data_lines(object_lines_df), keep=[])
    return rows


def scan_csv_strict(object_lines_df: DataFrame) -> DataFrame:
    """Strict read of one object's lines; raises :class:`ScanRefused` on the first bad line.

    Every field of every line is checked by one aggregate before any row is
    returned.
    """
    rows = strict_rows(data_lines(object_lines_df), keep=["object_key", "line_no"])
    bad = first_refusal(rows)
    if bad is not None:
        raise ScanRefused(*bad)
    return rows.select(*SOURCE_NAMES)
