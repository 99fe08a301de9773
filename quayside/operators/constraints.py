"""Key constraints checked in Spark before a load is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas


def check_primary_key(existing: DataFrame, new: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Key values that break a primary key over existing and new rows together.

    One row per distinct key value (NULLs grouped together) that has a NULL
    part or occurs more than once, with its occurrences on each side. The
    count is a partial aggregate, so a hot key does not overload one task.
    """
    key = key or schemas.NATURAL_KEY
    tagged = existing.select(*key, F.lit(1).alias("_e"), F.lit(0).alias("_n")).unionByName(
        new.select(*key, F.lit(0).alias("_e"), F.lit(1).alias("_n"))
    )
    counted = tagged.groupBy(*key).agg(
        F.sum("_e").cast("long").alias("existing_rows"), F.sum("_n").cast("long").alias("new_rows")
    )
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return counted.filter(has_null | (F.col("existing_rows") + F.col("new_rows") > 1))


class KeyViolation(ValueError):
    pass


def require_primary_key(existing: DataFrame, new: DataFrame, key: list[str] | None = None) -> None:
    """Refuse the load when :func:`check_primary_key` returns any row."""
    bad = check_primary_key(existing, new, key).limit(1).collect()
    if bad:
        raise KeyViolation(f"primary key broken, for example by {bad[0].asDict()}")
