"""Repairs of lines that a strict load refuses, where their meaning is plain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions import csv_fields as cf
from quayside.operators.audits import strict_reject_lines
from quayside.sources import landing


def mended_fields(line: Column) -> Column:
    """Fields of a line, split at semicolons if it has no comma, without an empty sixth one."""
    fields = F.when(line.contains(","), cf.split_fields(line)).otherwise(cf.split_fields(line, ";"))
    surplus = (F.size(fields) == cf.FIELD_COUNT + 1) & (F.get(fields, F.lit(cf.FIELD_COUNT)) == "")
    return F.when(surplus, F.slice(fields, 1, cf.FIELD_COUNT)).otherwise(fields)


def mended_integer(field: Column) -> Column:
    """A field without white space around its value and without decimals that are all zero."""
    text = F.regexp_replace(cf.strict_text(field), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    text = F.regexp_replace(text, r"\.0+\z", "")
    # What still holds quotes is no number, and must not be unquoted a second time.
    return F.when(text.contains('"'), field).otherwise(F.coalesce(text, F.lit("")))


def repair_refused_lines(lines: DataFrame) -> DataFrame:
    """All data lines that a strict load refuses, with their values where a repair makes them acceptable.

    Returns object_key, line_no, line, ``repaired``, the target's data columns as a raw load stores
    them, and ``reason``: why a line is still refused, NULL for repaired ones. Values are never guessed:
    text fields stay as they are, and so do lines that lack fields.
    """
    refused = strict_reject_lines(lines).drop("reason")
    split = landing.fence(refused.withColumns({"_f": mended_fields(F.col("line")), "_utf8": F.is_valid_utf8("line")}))
    fields = {name: cf.field(F.col("_f"), i) for i, name in enumerate(landing.RAW)}
    integers = {name: mended_integer(fields[name]) for name in landing.RAW[2:]}
    mended = split.withColumns({"_n": F.size("_f"), **fields, **integers}).drop("_f")
    read = landing.with_strict(mended, schemas.CODE_LENGTH)
    repaired = F.col("refusal").isNull()
    values = landing.strict_values(schemas.DATA_COLUMNS)
    read = read.select("object_key", "line_no", "line", repaired.alias("repaired"), *values, F.col("refusal").alias("reason"))
    stored = {c: F.when(F.col("repaired"), F.col(c)) for c in schemas.DATA_COLUMNS}
    return read.withColumns(stored | {c: cf.cut(stored[c], schemas.CODE_LENGTH) for c in schemas.CODE_COLUMNS})
