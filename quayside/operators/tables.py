"""Reports and views over loaded tables: per-load summaries, repeats, latest rows, profiles.

All grouping here is by partial aggregation (map-side combine), so a key
holding a third of the rows costs no more than any other. Where whole rows
must be kept per key, the per-key result is joined back by broadcast when it
is small and by a skew-split shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.values import area_year_label
from quayside.session import materialize


def _distinct_with_null(col: str):
    """Distinct values of ``col``, a NULL counting as one more value."""
    return F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def raw_load_summary(raw: DataFrame) -> DataFrame:
    """One row per load (distinct ``ingestion_timestamp``, NULL its own group)."""
    return raw.groupBy("ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("record_id").alias("min_record_id"),
        F.max("record_id").alias("max_record_id"),
        F.count_if(F.col("area_code").isNull()).cast("long").alias("null_area"),
        F.count_if(F.col("observation_year").isNull()).cast("long").alias("null_year"),
        F.sum(F.col("geographic_count").cast("long")).alias("geo_sum"),
        F.sum(F.col("economic_count").cast("long")).alias("ec_sum"),
    )


def raw_repeated_rows(raw: DataFrame) -> DataFrame:
    """Sets of raw rows with equal data columns (NULL equal to NULL)."""
    return (
        raw.groupBy(*schemas.DATA_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            _distinct_with_null("ingestion_timestamp").cast("long").alias("loads"),
            F.min("record_id").alias("first_record_id"),
        )
        .filter(F.col("copies") > 1)
    )


def staging_repeated_rows(staged: DataFrame) -> DataFrame:
    """Sets of staging rows equal apart from their load time."""
    cols = schemas.DATA_COLUMNS + ["area_year_combined"]
    return (
        staged.groupBy(*cols)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            _distinct_with_null("ingestion_timestamp").cast("long").alias("loads"),
            F.min("ingestion_timestamp").alias("first_loaded"),
        )
        .filter(F.col("copies") > 1)
    )


def raw_latest_per_key(raw: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Per natural key (NULL equal to NULL), the row with the largest ``record_id``.

    ``max`` of a struct led by ``record_id`` is a partial aggregate, so no
    key's rows are gathered in one task.
    """
    key = key or schemas.NATURAL_KEY
    cols = raw.columns
    latest = raw.groupBy(*key).agg(F.max(F.struct(*cols)).alias("_row"))
    return latest.select(*[F.col("_row")[c].alias(c) for c in cols])


def staging_latest_per_key(staged: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Per natural key, every row of that key's latest load (NULL time is oldest)."""
    key = key or schemas.NATURAL_KEY
    newest = staged.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.max("ingestion_timestamp").alias("_newest"))
    cond = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    joined = staged.join(newest, cond, "inner")
    kept = joined.filter(F.col("ingestion_timestamp").eqNullSafe(F.col("_newest")))
    return kept.select(*staged.columns)


def approx_column_profile(df: DataFrame, relative_error: float = 0.015) -> DataFrame:
    """Per column: exact NULL count and HyperLogLog++ distinct count, in one pass.

    A relative standard error of 1.5% keeps every estimate within 5% of the
    exact count with overwhelming probability, at 8,192 registers per column.
    """
    aggs = []
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).cast("long").alias(f"n_{c}"))
        aggs.append(F.approx_count_distinct(c, relative_error).cast("long").alias(f"d_{c}"))
    wide = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{c}").alias("null_count"),
                F.col(f"d_{c}").alias("approx_distinct"),
            )
            for c in df.columns
        ]
    )
    return wide.select(F.inline(cells))


def raw_staging_mismatches(raw: DataFrame, staged: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Natural keys whose current raw counts differ from the staging table's latest load, or that one table lacks.

    ``found_in`` tells whether the key is in ``both`` tables, only in ``raw`` or only
    in ``staging``. Both loads read the same objects, so where both accepted a line their
    counts should agree. The current raw row of a key is its latest
    (:func:`raw_latest_per_key`); the staging side is every distinct pair of
    counts in the key's latest load (:func:`staging_latest_per_key`). Keys
    compare NULL-equal; counts are compared NULL-equal as well.
    """
    key = key or schemas.NATURAL_KEY
    counts = ["geographic_count", "economic_count"]
    current = raw_latest_per_key(raw, key).select(*key, F.lit(True).alias("in_raw"), *[F.col(c).alias("raw_" + c) for c in counts])
    latest = staging_latest_per_key(staged, key).select(*key, *counts).distinct()
    latest = latest.select(*key, F.lit(True).alias("in_staging"), *[F.col(c).alias("staging_" + c) for c in counts])
    cond = [current[k].eqNullSafe(latest[k]) for k in key]
    differ = ~F.col("raw_geographic_count").eqNullSafe(F.col("staging_geographic_count")) | ~F.col(
        "raw_economic_count"
    ).eqNullSafe(F.col("staging_economic_count"))
    return (
        current.join(latest, cond, "full")
        .filter(differ | F.col("in_raw").isNull() | F.col("in_staging").isNull())
        .select(
            *[F.coalesce(current[k], latest[k]).alias(k) for k in key],
            *["raw_" + c for c in counts],
            *["staging_" + c for c in counts],
            F.when(F.col("in_staging").isNull(), "raw").when(F.col("in_raw").isNull(), "staging").otherwise("both").alias("found_in"),
        )
    )


def _gaps_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gaps between a partition's sorted keys, and one more row with its first and last key."""
    names = ["first", "last", "is_gap"]
    first = last = None
    for batch in batches:
        ids = batch.column(0).to_numpy()
        if not len(ids):
            continue
        first = ids[0] if first is None else first
        ids = ids if last is None else np.r_[last, ids]
        last = ids[-1]
        before, after = ids[:-1], ids[1:]
        gap = (after != before) & (after - 1 != before)
        yield pa.RecordBatch.from_arrays([pa.array(before[gap] + 1), pa.array(after[gap] - 1), pa.array(gap[gap])], names)
    if first is not None:
        yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([last]), pa.array([False])], names)


def raw_key_gaps(raw: DataFrame, key: str = "record_id") -> DataFrame:
    """Ranges of keys missing between the smallest and largest key of the raw table.

    Keys are handed out densely, so a gap is where a refused or rolled-back
    load used up keys. The keys are shuffled once, into sorted ranges; each
    range lists its own gaps. Those between two ranges follow from the ranges'
    first and last keys, a table of one row per partition.
    """
    ids = raw.select(F.col(key).cast("long").alias("id")).where("id IS NOT NULL")
    ids = ids.repartitionByRange("id").sortWithinPartitions("id")
    found = materialize(ids.mapInArrow(_gaps_within, "first long, last long, is_gap boolean"))
    ranges = found.where("NOT is_gap").select(F.lag("last").over(Window.orderBy("first")).alias("before"), "first")
    between = ranges.where("first > before + 1").select(F.col("before") + 1, F.col("first") - 1)
    gaps = found.where("is_gap").select(F.col("first").alias("first_missing"), F.col("last").alias("last_missing"))
    return gaps.union(between).withColumn("missing", F.col("last_missing") - F.col("first_missing") + 1)


def concat_composite_key(raw: DataFrame) -> DataFrame:
    return raw.select("record_id", area_year_label(F.col("area_code"), F.col("observation_year")).alias("area_year_combined"))


# DuckDB statements of the same reports over the tables registered as views,
# used to check the Spark plans.

RAW_LOAD_SUMMARY_SQL = """
SELECT ingestion_timestamp, count(*) AS row_count, min(record_id) AS min_record_id,
       max(record_id) AS max_record_id,
       count(*) FILTER (WHERE area_code IS NULL) AS null_area,
       count(*) FILTER (WHERE observation_year IS NULL) AS null_year,
       CAST(sum(geographic_count) AS BIGINT) AS geo_sum, CAST(sum(economic_count) AS BIGINT) AS ec_sum
FROM raw_units GROUP BY ingestion_timestamp
"""

RAW_REPEATED_ROWS_SQL = """
SELECT anzsic_code, area_code, observation_year, geographic_count, economic_count,
       count(*) AS copies,
       count(DISTINCT ingestion_timestamp) + max(CASE WHEN ingestion_timestamp IS NULL THEN 1 ELSE 0 END) AS loads,
       min(record_id) AS first_record_id
FROM raw_units
GROUP BY anzsic_code, area_code, observation_year, geographic_count, economic_count
HAVING count(*) > 1
"""

STAGING_REPEATED_ROWS_SQL = """
SELECT anzsic_code, area_code, observation_year, geographic_count, economic_count, area_year_combined,
       count(*) AS copies,
       count(DISTINCT ingestion_timestamp) + max(CASE WHEN ingestion_timestamp IS NULL THEN 1 ELSE 0 END) AS loads,
       min(ingestion_timestamp) AS first_loaded
FROM staged_units
GROUP BY anzsic_code, area_code, observation_year, geographic_count, economic_count, area_year_combined
HAVING count(*) > 1
"""

RAW_LATEST_PER_KEY_SQL = """
SELECT record_id, anzsic_code, area_code, observation_year, geographic_count, economic_count, ingestion_timestamp
FROM raw_units
QUALIFY row_number() OVER (PARTITION BY anzsic_code, area_code, observation_year ORDER BY record_id DESC) = 1
"""

STAGING_LATEST_PER_KEY_SQL = """
SELECT anzsic_code, area_code, observation_year, geographic_count, economic_count, ingestion_timestamp, area_year_combined
FROM staged_units
QUALIFY ingestion_timestamp IS NOT DISTINCT FROM
        max(ingestion_timestamp) OVER (PARTITION BY anzsic_code, area_code, observation_year)
"""

CONCAT_COMPOSITE_KEY_SQL = """
SELECT record_id, area_code || '_' || CAST(observation_year AS VARCHAR) AS area_year_combined FROM raw_units
"""

SELECT_TARGET_ORDER_SQL = """
SELECT anzsic_code, area_code, observation_year, geographic_count, economic_count, ingestion_timestamp,
       area_code || '_' || CAST(observation_year AS VARCHAR) AS area_year_combined
FROM raw_units
"""

RAW_STAGING_MISMATCHES_SQL = """
WITH r AS (
  SELECT * FROM raw_units
  QUALIFY row_number() OVER (PARTITION BY anzsic_code, area_code, observation_year ORDER BY record_id DESC) = 1),
s AS (
  SELECT DISTINCT anzsic_code, area_code, observation_year, geographic_count, economic_count, 1 AS here FROM staged_units
  QUALIFY ingestion_timestamp IS NOT DISTINCT FROM
          max(ingestion_timestamp) OVER (PARTITION BY anzsic_code, area_code, observation_year))
SELECT coalesce(r.anzsic_code, s.anzsic_code), coalesce(r.area_code, s.area_code),
       coalesce(r.observation_year, s.observation_year), r.geographic_count AS raw_geographic_count, r.economic_count AS raw_economic_count,
       s.geographic_count AS staging_geographic_count, s.economic_count AS staging_economic_count,
       CASE WHEN s.here IS NULL THEN 'raw' WHEN r.record_id IS NULL THEN 'staging' ELSE 'both' END AS found_in
FROM r FULL JOIN s
  ON r.anzsic_code IS NOT DISTINCT FROM s.anzsic_code AND r.area_code IS NOT DISTINCT FROM s.area_code
 AND r.observation_year IS NOT DISTINCT FROM s.observation_year
WHERE s.here IS NULL OR r.record_id IS NULL
   OR r.geographic_count IS DISTINCT FROM s.geographic_count OR r.economic_count IS DISTINCT FROM s.economic_count
"""

RAW_KEY_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT record_id AS id FROM raw_units WHERE record_id IS NOT NULL),
     nxt AS (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM ids)
SELECT id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - id - 1 AS missing
FROM nxt WHERE next_id > id + 1
"""
