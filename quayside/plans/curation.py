"""The analysis table: one row per industry, area and year from all stored objects.

The loads bind fields by position, as the objects' senders promise one order. Here
columns are found by the header's names instead, so that objects with swapped
columns come out right, and later arrivals replace earlier counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions import csv_fields as cf
from quayside.operators import columns
from quayside.operators.sizing import broadcast_if_small
from quayside.session import stored
from quayside.sources import landing
from quayside.sources.tables import Landing

NULL_KEY = "null_key"


def header_names(line: Column) -> Column:
    """A header's names without byte-order mark, quotes, letter case and trailing carriage return."""
    text = F.regexp_replace(cf.record_text(line), "^\ufeff", "")
    return F.split(F.lower(F.replace(text, F.lit('"'), F.lit(""))), ",", -1)


@dataclass
class Curated:
    """The table, the lines set aside (with a reason) and the objects left out for their header."""

    rows: DataFrame
    set_aside: DataFrame
    left_out: DataFrame


@contextmanager
def curate(land: Landing) -> Iterator[Curated]:
    """Curate all listed objects, in tables to be read within the ``with`` block.

    For each key the line of the latest arrival counts; ties go to the largest
    object key, then the largest line number. Lines that a strict load would refuse
    and lines without a full key are set aside. Objects whose header doesn't list the
    five expected names once each are left out.
    """
    expected = [name.lower() for name in landing.SOURCE_NAMES]
    flagged = landing.with_header_flag(land.lines)
    arrivals = land.objects.select("object_key", "arrived_at")
    heads = flagged.where("is_header").select("object_key", F.col("line").alias("header")).join(arrivals, "object_key")
    named = F.array_sort(header_names(F.col("header"))) == F.array(*map(F.lit, sorted(expected)))
    places = F.array(*(F.array_position(header_names(F.col("header")), name).cast("int") for name in expected))
    heads = broadcast_if_small(heads.select("object_key", "arrived_at", "header", F.when(named, places).alias("places")))

    data = flagged.where("NOT is_header").drop("is_header")
    data = data.join(heads.where("places IS NOT NULL").drop("header"), "object_key")
    split = landing.split_line(data)
    fields = F.array(*landing.RAW)
    split = split.withColumns({r: F.get(fields, F.col("places")[k] - 1) for k, r in enumerate(landing.RAW)})
    parsed = landing.with_strict(split, schemas.CODE_LENGTH).select(
        "object_key", "arrived_at", "line_no", "line", *landing.strict_values(schemas.DATA_COLUMNS), "refusal"
    )
    no_key = F.greatest(*(F.col(c).isNull() for c in schemas.NATURAL_KEY))
    judged = (
        parsed.withColumn("reason", F.coalesce("refusal", F.when(no_key, NULL_KEY)))
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .transform(columns.cut_codes, schemas.RAW)
    )
    counts = ["geographic_count", "economic_count"]
    latest = F.max(F.struct("arrived_at", "object_key", "line_no", *counts)).alias("last")
    with stored(judged) as judged:  # parsed once for both tables
        rows = judged.where("reason IS NULL").groupBy(*schemas.NATURAL_KEY).agg(latest)
        yield Curated(
            rows.select(*schemas.NATURAL_KEY, *(F.col("last")[c].alias(c) for c in [*counts, "object_key", "line_no"])),
            judged.where("reason IS NOT NULL").select("object_key", "line_no", "line", "reason"),
            heads.where("places IS NULL").select("object_key", "header"),
        )


def write_curated(land: Landing, folder: str) -> None:
    """Write ``units`` (partitioned by year), ``set_aside`` and ``left_out`` as new tables under ``folder``."""
    with curate(land) as found:
        # Rows of a year go to a few tasks, split further where a year is large.
        units = found.rows.hint("rebalance", F.col("observation_year"))
        units.write.partitionBy("observation_year").parquet(f"{folder}/units")
        found.set_aside.write.parquet(f"{folder}/set_aside")
        found.left_out.write.parquet(f"{folder}/left_out")
