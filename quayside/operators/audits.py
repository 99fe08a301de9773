"""Audits of stored objects, computed before (or instead of) loading them.

Every audit is one pass over the data lines: the line is split once, the
per-line verdicts are columns, and per-object results are partial
aggregates, so an object holding a third of all lines is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions import csv_fields as cf
from quayside.functions.values import plain_decimal
from quayside.sources import landing

SOURCE_NAMES = landing.SOURCE_NAMES
EXPECTED_HEADER = ",".join(SOURCE_NAMES)
_INTEGER_SOURCES = ["year", "geo_count", "ec_count"]


def _as_text(name: str, value):
    return plain_decimal(value) if name in _INTEGER_SOURCES else value


def strict_reject_lines(lines: DataFrame) -> DataFrame:
    """Data lines a strict load refuses, each with the first reason that applies."""
    rows = landing.strict_rows(
        landing.data_lines(lines), keep=["object_key", "line_no", "line"], code_limit=schemas.CODE_LENGTH
    )
    return rows.filter(F.col("refusal").isNotNull()).select(
        "object_key", "line_no", "line", F.col("refusal").alias("reason")
    )


def lenient_nulled_fields(lines: DataFrame) -> DataFrame:
    """Fields the lenient reader turns into NULL although the line holds text there."""
    data = landing.data_lines(lines).filter(~cf.is_blank(F.col("line")))
    parsed = landing.with_lenient(landing.split_line(data))
    values = [c for c in landing.lenient_values()]
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(raw).alias("field_text"),
                (value.isNull() & F.col(raw).isNotNull() & ~F.col(raw).isin("", '""')).alias("nulled"),
            )
            for name, raw, value in zip(SOURCE_NAMES, landing.RAW, values)
        ]
    )
    return (
        parsed.select("object_key", "line_no", F.inline(cells))
        .filter("nulled")
        .select("object_key", "line_no", "column_name", "field_text")
    )


def reader_disagreements(lines: DataFrame) -> DataFrame:
    """Values on strictly accepted lines where the lenient and strict readers differ."""
    parsed = landing.with_lenient(landing.with_strict(landing.split_line(landing.data_lines(lines))))
    lenient = landing.lenient_values()
    strict = landing.strict_values()
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                _as_text(name, lv).alias("lenient_value"),
                _as_text(name, sv).alias("strict_value"),
            )
            for name, lv, sv in zip(SOURCE_NAMES, lenient, strict)
        ]
    )
    accepted = parsed.filter(F.col("refusal").isNull())
    return (
        accepted.select("object_key", "line_no", F.inline(cells))
        .filter(~F.col("lenient_value").eqNullSafe(F.col("strict_value")))
        .select("object_key", "line_no", "column_name", "lenient_value", "strict_value")
    )


def parse_both(data: DataFrame) -> DataFrame:
    """Data lines parsed by both readers, one row per line.

    Columns: ``object_key``, ``line_no``, ``blank``, ``refusal`` (strict,
    with the 100-character limit), the strict values ``s_<field>``, the
    lenient values ``l_<field>`` and ``lenient_long`` (a lenient code over the
    limit on a non-blank line).
    """
    parsed = landing.with_lenient(landing.with_strict(landing.split_line(data), schemas.CODE_LENGTH))
    blank = cf.is_blank(F.col("line"))
    lenient_long = cf.too_long(F.col(landing.LENIENT_TEXT[0]), schemas.CODE_LENGTH) | cf.too_long(
        F.col(landing.LENIENT_TEXT[1]), schemas.CODE_LENGTH
    )
    return parsed.select(
        "object_key",
        "line_no",
        blank.alias("blank"),
        "refusal",
        *[c.alias("s_" + n) for c, n in zip(landing.strict_values(), SOURCE_NAMES)],
        *[c.alias("l_" + n) for c, n in zip(landing.lenient_values(), SOURCE_NAMES)],
        (lenient_long & ~blank).alias("lenient_long"),
    )


def states_of(parsed: DataFrame) -> DataFrame:
    """Per object, from :func:`parse_both` rows: line counts and each load's verdict.

    Columns: ``object_key``, ``data_lines`` (blank lines included),
    ``lenient_rows`` (non-blank data lines), ``strict_reason`` (NULL,
    ``parse_error`` or ``value_too_long``), ``first_bad_line`` and
    ``lenient_too_long``.
    """
    parse_error = F.col("refusal").isin(cf.PARSE_REFUSALS)
    return parsed.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~F.col("blank")).alias("lenient_rows"),
        F.when(F.count_if(parse_error) > 0, F.lit("parse_error"))
        .when(F.count_if(F.col("refusal").isNotNull()) > 0, F.lit(cf.REFUSE_TOO_LONG))
        .alias("strict_reason"),
        F.min(F.when(F.col("refusal").isNotNull(), F.col("line_no"))).alias("first_bad_line"),
        (F.count_if("lenient_long") > 0).alias("lenient_too_long"),
    )


def object_states(lines: DataFrame) -> DataFrame:
    """Per object: data line counts and whether each reader's load would pass (see :func:`states_of`)."""
    return states_of(parse_both(landing.data_lines(lines)))


def object_load_preflight(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed object: would the strict raw load and the lenient staging load pass?"""
    states = object_states(lines)
    listed = objects.select("object_key").distinct()
    joined = listed.join(states, "object_key", "left")
    return joined.select(
        "object_key",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.col("strict_reason").isNull().alias("strict_ok"),
        F.col("first_bad_line"),
        (~F.coalesce("lenient_too_long", F.lit(False))).alias("lenient_ok"),
    )


def header_mismatch_objects(lines: DataFrame) -> DataFrame:
    """Objects whose header is not exactly the expected one, and whether only its spelling differs."""
    headers = landing.with_header_flag(lines).filter("is_header")
    text = cf.record_text(F.col("line"))
    names = F.lower(F.regexp_replace(F.regexp_replace(text, "^\ufeff", ""), '"', ""))
    return headers.filter(text != EXPECTED_HEADER).select(
        "object_key",
        F.col("line").alias("header"),
        (names == EXPECTED_HEADER.lower()).alias("same_names"),
    )


def object_control_totals(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed object: parsed rows, NULLs per field and count sums, for reconciliation."""
    rows = landing.lenient_rows(landing.data_lines(lines), keep=["object_key"])
    totals = rows.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("data_rows"),
        *[F.count_if(F.col(c).isNull()).alias(a) for c, a in zip(SOURCE_NAMES, ["null_code", "null_area", "null_year", "null_geo", "null_ec"])],
        F.sum(F.col("geo_count").cast("long")).alias("geo_sum"),
        F.sum(F.col("ec_count").cast("long")).alias("ec_sum"),
    )
    listed = objects.select("object_key").distinct()
    counts = ["data_rows", "null_code", "null_area", "null_year", "null_geo", "null_ec"]
    return listed.join(totals, "object_key", "left").select(
        "object_key",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        "geo_sum",
        "ec_sum",
    )


def text_hygiene_report(lines: DataFrame) -> DataFrame:
    """Per object: carriage returns, blank lines, non-ASCII lines and a byte-order mark."""
    flagged = landing.with_header_flag(lines)
    line = F.col("line")
    data = ~F.col("is_header")
    return flagged.groupBy("object_key").agg(
        F.count_if(data).cast("long").alias("data_lines"),
        F.count_if(line.endswith("\r")).cast("long").alias("crlf_lines"),
        F.count_if(data & cf.is_blank(line)).cast("long").alias("blank_lines"),
        F.count_if(line.rlike("[^\\x00-\\x7F]")).cast("long").alias("non_ascii_lines"),
        F.coalesce(F.max(F.when(F.col("is_header"), line.startswith("\ufeff"))), F.lit(False)).alias("header_bom"),
    )


def object_duplicate_keys(lines: DataFrame) -> DataFrame:
    """Natural keys on two or more data lines of one object, and whether those lines are identical."""
    data = landing.data_lines(lines).withColumn("_text", cf.record_text(F.col("line")))
    rows = landing.lenient_rows(data, keep=["object_key", "_text"])
    key = ["anzsic06", "Area", "year"]
    grouped = (
        rows.filter(F.col("anzsic06").isNotNull() & F.col("Area").isNotNull() & F.col("year").isNotNull())
        .groupBy("object_key", *key)
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            (F.min("_text") == F.max("_text")).alias("identical"),
        )
        .filter(F.col("line_count") > 1)
    )
    return grouped.select(
        "object_key",
        F.col("anzsic06").alias("anzsic_code"),
        F.col("Area").alias("area_code"),
        F.col("year").alias("observation_year"),
        "line_count",
        "identical",
    )


def enforce_column_types(lines: DataFrame) -> DataFrame:
    """Per object and target column, values that break the target's types or lengths.

    A line without exactly five fields counts once, under ``field_count``.
    Every field of every line is inspected.
    """
    data = landing.with_strict(landing.split_line(landing.data_lines(lines)))
    good_count = F.col("_n") == cf.FIELD_COUNT
    checks = [F.struct(F.lit("field_count").alias("column_name"), (~good_count).alias("bad"))]
    for i, name in enumerate(schemas.DATA_COLUMNS):
        text = F.col(landing.STRICT_TEXT[i])
        if i < 2:
            broken = cf.too_long(text, schemas.CODE_LENGTH)
        else:
            broken = text.isNotNull() & F.col(f"_sv{i}").isNull()
        checks.append(F.struct(F.lit(name).alias("column_name"), (good_count & broken).alias("bad")))
    return (
        data.select("object_key", F.inline(F.array(*checks)))
        .filter("bad")
        .groupBy("object_key", "column_name")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def described(violations: DataFrame) -> str:
    """One object's counts of :func:`enforce_column_types` as text, for the message of a refused load."""
    counts = sorted(violations.select("column_name", "violations").collect())  # a row for each column at most
    return ", ".join(f"{name}: {count}" for name, count in counts)


# DuckDB statements of the two line-level reports that need no CSV parsing,
# over the tables registered as views, used to check the Spark plans.

TEXT_HYGIENE_REPORT_SQL = """
WITH heads AS (SELECT object_key, min(line_no) AS header_no FROM landing_lines GROUP BY object_key)
SELECT l.object_key,
       count(*) FILTER (WHERE l.line_no <> h.header_no) AS data_lines,
       count(*) FILTER (WHERE suffix(l.line, chr(13))) AS crlf_lines,
       count(*) FILTER (WHERE l.line_no <> h.header_no AND regexp_replace(l.line, '\\r$', '') = '') AS blank_lines,
       count(*) FILTER (WHERE regexp_matches(l.line, '[^\\x00-\\x7F]')) AS non_ascii_lines,
       coalesce(bool_or(l.line_no = h.header_no AND starts_with(l.line, chr(65279))), false) AS header_bom
FROM landing_lines l JOIN heads h USING (object_key)
GROUP BY l.object_key
"""

HEADER_MISMATCH_OBJECTS_SQL = """
WITH heads AS (SELECT object_key, min(line_no) AS header_no FROM landing_lines GROUP BY object_key),
     header AS (
       SELECT l.object_key, l.line, regexp_replace(l.line, '\\r$', '') AS text
       FROM landing_lines l JOIN heads h ON l.object_key = h.object_key AND l.line_no = h.header_no)
SELECT object_key, line AS header,
       lower(replace(regexp_replace(text, '^' || chr(65279), ''), '"', '')) = 'anzsic06,area,year,geo_count,ec_count' AS same_names
FROM header
WHERE text <> 'anzsic06,Area,year,geo_count,ec_count'
"""
