"""Column operators: renaming, positional binding, projection, stamping, defaults.

Each is a ``DataFrame -> DataFrame`` function suitable for
``DataFrame.transform``; all are projections that Catalyst collapses into
the scan's stage, so none adds a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import schemas
from quayside.functions import csv_fields as cf
from quayside.functions.values import area_year_label, load_time_literal


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename source fields to target columns by name; values are untouched."""
    return df.withColumnsRenamed(mapping or schemas.SOURCE_TO_TARGET)


def map_columns_by_position(df: DataFrame, columns: list[str] | None = None, start: int = 0) -> DataFrame:
    """Bind the columns from ``start`` on to ``columns`` by position, ignoring their names.

    A file whose header lists ``ec_count`` before ``geo_count`` still fills
    ``geographic_count`` from its fourth field.
    """
    columns = columns or schemas.DATA_COLUMNS
    leading = df.columns[:start]
    bound = df.columns[start : start + len(columns)]
    if len(bound) != len(columns):
        raise ValueError(f"need {len(columns)} columns from position {start}, found {len(bound)}")
    return df.toDF(*leading, *columns, *df.columns[start + len(columns) :])


def add_ingestion_timestamp(
    df: DataFrame, at: str | dt.datetime | None = None, name: str = "ingestion_timestamp"
) -> DataFrame:
    """Stamp every row with one load time (a literal fixed on the driver)."""
    return df.withColumn(name, load_time_literal(at))


def add_area_year_label(df: DataFrame, name: str = "area_year_combined") -> DataFrame:
    return df.withColumn(name, area_year_label(F.col("area_code"), F.col("observation_year")))


def select_target_order(df: DataFrame, target: StructType = schemas.STAGING) -> DataFrame:
    """Project exactly the target's columns, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def fill_column_defaults(
    df: DataFrame, target: StructType, at: str | dt.datetime | None = None, skip: list[str] | None = None
) -> DataFrame:
    """Add the target columns the load leaves out, with their declared default.

    A column the load supplies is kept as is: a supplied NULL stays NULL.
    Columns in ``skip`` (for example a generated key) are not added.
    """
    skip = set(skip or [])
    present = set(df.columns)
    added = {}
    for f in target.fields:
        if f.name in present or f.name in skip:
            continue
        default = f.metadata.get("default")
        if default == schemas.LOAD_TIME:
            added[f.name] = load_time_literal(at)
        else:
            added[f.name] = F.lit(None).cast(f.dataType)
    return df.withColumns(added) if added else df


def cut_codes(df: DataFrame, target: StructType) -> DataFrame:
    """Cut bounded text columns to their limit (use after the length check passed)."""
    limits = schemas.max_lengths(target)
    return df.withColumns({c: cf.cut(F.col(c), n) for c, n in limits.items() if c in df.columns})


def staging_rows(rows: DataFrame, at: str | dt.datetime | None = None) -> DataFrame:
    """Leniently parsed source rows as staging rows: rename, cut, stamp, label, project."""
    return (
        rows.transform(rename_columns)
        .transform(cut_codes, schemas.STAGING)
        .transform(add_ingestion_timestamp, at)
        .transform(add_area_year_label)
        .transform(select_target_order, schemas.STAGING)
    )
