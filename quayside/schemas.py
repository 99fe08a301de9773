"""Source and target schemas.

One ``StructType`` per table carries everything the loaders need: column order,
Spark types, and, in field metadata, the character limit of bounded text
columns (``max_length``), a column's default (``default``) and the generated
primary key (``primary_key``). Table creation, projections and checks all
derive from these declarations, so they cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Default of a column that takes the time of the load that wrote the row.
LOAD_TIME = "load_time"

CODE_LENGTH = 100
LABEL_LENGTH = 255


def _text(name: str, max_length: int | None = None) -> StructField:
    meta = {"max_length": max_length} if max_length else {}
    return StructField(name, StringType(), True, meta)


# Fields of a source CSV object, bound by position (the header is never used).
SOURCE = StructType(
    [
        _text("anzsic06"),
        _text("Area"),
        StructField("year", IntegerType(), True),
        StructField("geo_count", IntegerType(), True),
        StructField("ec_count", IntegerType(), True),
    ]
)

# Source field name -> target column name, in field order.
SOURCE_TO_TARGET = {
    "anzsic06": "anzsic_code",
    "Area": "area_code",
    "year": "observation_year",
    "geo_count": "geographic_count",
    "ec_count": "economic_count",
}

DATA_COLUMNS = list(SOURCE_TO_TARGET.values())
CODE_COLUMNS = ["anzsic_code", "area_code"]
INTEGER_COLUMNS = ["observation_year", "geographic_count", "economic_count"]
NATURAL_KEY = ["anzsic_code", "area_code", "observation_year"]

_DATA_FIELDS = [
    _text("anzsic_code", CODE_LENGTH),
    _text("area_code", CODE_LENGTH),
    StructField("observation_year", IntegerType(), True),
    StructField("geographic_count", IntegerType(), True),
    StructField("economic_count", IntegerType(), True),
]

_TIMESTAMP = StructField(
    "ingestion_timestamp", TimestampNTZType(), True, {"default": LOAD_TIME}
)

# Keyed raw target: strict loads, generated dense key.
RAW = StructType(
    [StructField("record_id", LongType(), False, {"primary_key": True, "generated": True})]
    + _DATA_FIELDS
    + [_TIMESTAMP]
)

# Keyless staging target: lenient loads; the job sets the timestamp itself.
STAGING = StructType(
    _DATA_FIELDS
    + [
        StructField("ingestion_timestamp", TimestampNTZType(), True),
        _text("area_year_combined", LABEL_LENGTH),
    ]
)

# Where the load requests come from and what they produce.
RAW_JOB = "raw_ingest"
STAGING_JOB = "staging_transform"


def max_lengths(schema: StructType) -> dict[str, int]:
    """Character limits of the bounded text columns of ``schema``."""
    return {f.name: f.metadata["max_length"] for f in schema.fields if f.metadata.get("max_length")}


def primary_key(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if f.metadata.get("primary_key")]


def defaults(schema: StructType) -> dict[str, str]:
    return {f.name: f.metadata["default"] for f in schema.fields if "default" in f.metadata}
