"""Scalar helpers: decimal text, the area-year label and load times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def plain_decimal(value: Column) -> Column:
    """Integer as plain decimal text: ``+02024`` parsed to 2024 gives ``2024``."""
    return value.cast("string")


def area_year_label(area: Column, year: Column, sep: str = "_") -> Column:
    """``area`` + ``sep`` + ``year``; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL; an empty area gives ``_2024``.
    """
    return F.concat(area, F.lit(sep), plain_decimal(year))


def load_time_literal(at: str | dt.datetime | None = None) -> Column:
    """A zone-less timestamp literal for one load.

    With no ``at`` the current UTC wall-clock time is read once, on the
    driver, so a preview, the write and any retried task all see the same
    value (``current_timestamp()`` would be re-read every time a plan is
    optimized).
    """
    if at is None:
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(at, dt.datetime):
        if at.tzinfo is not None:
            at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        at = at.isoformat(sep=" ")
    return F.lit(at).cast("timestamp_ntz")


def utc_wall_clock(instant: Column) -> Column:
    """A ``timestamp`` (an instant) as its UTC wall-clock ``timestamp_ntz``.

    Works from epoch microseconds, so the session time zone never enters.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
