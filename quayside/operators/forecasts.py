"""Forecasts of next year's counts from the years before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.tables import raw_latest_per_key

PAIR = ["anzsic_code", "area_code"]


def _methods(history: Column, year: Column) -> dict[str, Column]:
    """What each method expects for ``year``, given (year, count) pairs in the order of years."""
    counts = history["count"]
    first, last, sorted_counts = F.get(history, F.lit(0)), F.element_at(history, -1), F.array_sort(counts)
    middle = F.get(sorted_counts, F.floor((F.size(counts) - 1) / 2).cast("int"))
    median = (middle + F.get(sorted_counts, F.floor(F.size(counts) / 2).cast("int"))) / 2
    yearly = (last["count"] - first["count"]) / F.greatest(last["year"] - first["year"], F.lit(1))
    return {
        "last": last["count"].cast("double"),
        "median": median,
        "between": (last["count"] + median) / 2,
        "trend": last["count"] + yearly * (year - last["year"]),
    }


def unit_count_forecast(raw: DataFrame, year: int = 2024) -> DataFrame:
    """Business locations expected in ``year`` for each industry and area with a count from before it.

    Several plain methods (the last count, the median, halfway between them, the average
    yearly change) are tried on the last known year of every industry and area, each from the years
    before that one. The one with the smallest error over all of them makes the forecasts. Rows
    of ``year`` and later are never read.
    """
    known = raw.where((F.col("observation_year") < year) & F.col("anzsic_code").isNotNull() & F.col("area_code").isNotNull())
    # A natural key has one current row, so a history holds one entry a year.
    histories = (
        raw_latest_per_key(known)
        .where("geographic_count IS NOT NULL")
        .groupBy(*PAIR)
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(F.col("observation_year").cast("long").alias("year"), F.col("geographic_count").cast("long").alias("count"))
                )
            ).alias("history")
        )
    )
    last = F.element_at("history", -1)
    earlier = F.slice("history", 1, F.size("history") - 1)
    tried = histories.where(F.size("history") > 1).select(last.alias("last"), earlier.alias("earlier"))
    # Errors are summed as whole eighths, so that the order of the rows can't change the choice.
    errors = tried.agg(
        *[
            F.sum(F.round(F.abs(guess - F.col("last.count")) * 8).cast("long")).alias(name)
            for name, guess in _methods(F.col("earlier"), F.col("last.year")).items()
        ]
    ).first().asDict()
    best = min(errors, key=lambda name: errors[name] or 0)  # the first one, if nothing could be tried
    return histories.select(
        *PAIR,
        F.lit(year).alias("observation_year"),
        last["count"].cast("int").alias("last_count"),
        _methods(F.col("history"), F.lit(year))[best].alias("forecast"),
    )
