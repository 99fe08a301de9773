"""Industries against each other: what areas specialise in, and totals that their parts don't add up to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.tables import raw_latest_per_key

ALL_INDUSTRIES = "T"


def area_specialisation(raw: DataFrame) -> DataFrame:
    """How much larger an industry's share of an area's employees is than its share of all employees.

    Works on the current row of each natural key. An area and year without employees in
    the row of all industries has no shares and is left out. A ``quotient`` above 1 means that
    the area has more than its share of the industry.
    """
    current = raw_latest_per_key(raw).where("anzsic_code IS NOT NULL AND observation_year IS NOT NULL")
    is_all = F.col("anzsic_code") == ALL_INDUSTRIES
    # Shares of the whole country are worked out for each industry and year, before they meet the areas.
    totals = current.groupBy("anzsic_code", "observation_year").agg(F.sum("economic_count").alias("total"))
    every = totals.where(is_all).select("observation_year", F.col("total").alias("total_of_all"))
    shares = totals.join(every, "observation_year").select(
        "anzsic_code", "observation_year", (F.col("total") / F.nullif("total_of_all", F.lit(0))).alias("total_share")
    )
    areas = current.where(is_all & (F.col("economic_count") > 0))
    areas = areas.select("area_code", "observation_year", F.col("economic_count").alias("of_area"))
    return (
        current.where(~is_all & F.col("economic_count").isNotNull())
        .join(areas, ["area_code", "observation_year"])
        .join(shares, ["anzsic_code", "observation_year"])
        .withColumn("area_share", F.col("economic_count") / F.col("of_area"))
        .select(
            *schemas.NATURAL_KEY,
            "area_share",
            "total_share",
            (F.col("area_share") / F.nullif("total_share", F.lit(0.0))).alias("quotient"),
        )
    )


def parent_code(code: Column) -> Column:
    """The industry that ``code`` is a direct part of; NULL for all industries and for text that is no code.

    Letters are parts of all industries, two digits of their letter, and further digits of
    the code before them.
    """
    return (
        F.when(code.rlike(r"^[A-SU-Z]\z"), ALL_INDUSTRIES)
        .when(code.rlike(r"^[A-SU-Z][0-9]{2}\z"), code.substr(1, 1))
        .when(code.rlike(r"^[A-SU-Z][0-9]{3,4}\z"), code.substr(F.lit(1), F.length(code) - 1))
    )


def industry_hierarchy_check(raw: DataFrame) -> DataFrame:
    """Counts of each industry that has parts in the same area and year, against the sums of these parts.

    Works on the current row of each natural key. A gap is NULL where the industry
    has no count, or none of its parts has one.
    """
    current = raw_latest_per_key(raw).dropna(subset=schemas.NATURAL_KEY)
    parts = (
        current.withColumn("anzsic_code", parent_code(F.col("anzsic_code")))
        .where("anzsic_code IS NOT NULL")
        .groupBy(*schemas.NATURAL_KEY)
        .agg(
            F.count("*").alias("parts"),
            F.sum("geographic_count").alias("parts_geo"),
            F.sum("economic_count").alias("parts_ec"),
        )
    )
    return current.join(parts, schemas.NATURAL_KEY).select(
        *schemas.NATURAL_KEY,
        "parts",
        "geographic_count",
        "parts_geo",
        (F.col("geographic_count") - F.col("parts_geo")).alias("geo_gap"),
        "economic_count",
        "parts_ec",
        (F.col("economic_count") - F.col("parts_ec")).alias("ec_gap"),
    )


AREA_SPECIALISATION_SQL = """
WITH latest AS (
  SELECT * FROM raw_units
  QUALIFY row_number() OVER (PARTITION BY anzsic_code, area_code, observation_year ORDER BY record_id DESC) = 1),
t AS (
  SELECT anzsic_code, observation_year, CAST(sum(economic_count) AS BIGINT) AS ec
  FROM latest WHERE anzsic_code IS NOT NULL GROUP BY ALL),
s AS (
  SELECT l.anzsic_code, l.area_code, l.observation_year, l.economic_count / a.economic_count AS area_share,
         t.ec / nullif(e.ec, 0) AS total_share
  FROM latest l
  JOIN latest a ON a.area_code = l.area_code AND a.observation_year = l.observation_year AND a.anzsic_code = 'T'
  JOIN t ON t.anzsic_code = l.anzsic_code AND t.observation_year = l.observation_year
  JOIN t e ON e.anzsic_code = 'T' AND e.observation_year = l.observation_year
  WHERE l.anzsic_code <> 'T' AND l.economic_count IS NOT NULL AND a.economic_count > 0)
SELECT *, area_share / nullif(total_share, 0) AS quotient FROM s
"""

INDUSTRY_HIERARCHY_CHECK_SQL = """
WITH latest AS (
  SELECT * FROM raw_units
  QUALIFY row_number() OVER (PARTITION BY anzsic_code, area_code, observation_year ORDER BY record_id DESC) = 1)
SELECT w.anzsic_code, w.area_code, w.observation_year, count(*) AS parts,
       w.geographic_count, CAST(sum(p.geographic_count) AS BIGINT) AS parts_geo,
       w.geographic_count - CAST(sum(p.geographic_count) AS BIGINT) AS geo_gap,
       w.economic_count, CAST(sum(p.economic_count) AS BIGINT) AS parts_ec,
       w.economic_count - CAST(sum(p.economic_count) AS BIGINT) AS ec_gap
FROM latest w JOIN latest p ON p.area_code = w.area_code AND p.observation_year = w.observation_year
 AND regexp_full_match(p.anzsic_code, '[A-SU-Z]([0-9]{2,4})?')
 AND w.anzsic_code = CASE length(p.anzsic_code) WHEN 1 THEN 'T' WHEN 3 THEN p.anzsic_code[:1] ELSE p.anzsic_code[:-2] END
GROUP BY w.anzsic_code, w.area_code, w.observation_year, w.geographic_count, w.economic_count
"""
