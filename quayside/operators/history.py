"""What the raw table's past loads say about its counts: revisions and yearly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.tables import raw_latest_per_key


def unit_count_revisions(raw: DataFrame) -> DataFrame:
    """Every version of a natural key's counts, with the time from and to which it held.

    A load counts once for a key, by its largest ``record_id``. A version lasts as
    long as the counts stay the same from load to load, so a value that comes back
    later is a version of its own. Windows run over one key's loads at a time.
    """
    key, counts = schemas.NATURAL_KEY, ["geographic_count", "economic_count"]
    loaded = raw.groupBy(*key, "ingestion_timestamp").agg(F.max(F.struct("record_id", *counts)).alias("row"))
    loaded = loaded.select(*key, "ingestion_timestamp", "row.*")
    in_order = Window.partitionBy(*key).orderBy("record_id")
    before = F.lag(F.struct(*counts)).over(in_order)
    changed = F.when(before.eqNullSafe(F.struct(*counts)), 0).otherwise(1)
    versions = (
        loaded.withColumn("changed", changed)
        .withColumn("version", F.sum("changed").over(in_order))
        .groupBy(*key, "version")
        .agg(F.min(F.struct("record_id", "ingestion_timestamp", *counts)).alias("first"), F.count("*").alias("loads"))
    )
    following = F.lead("first").over(Window.partitionBy(*key).orderBy("version"))
    return versions.withColumn("following", following).select(
        *key,
        "version",
        *[F.col("first")[c].alias(c) for c in counts],
        F.col("first.record_id").alias("first_record_id"),
        F.col("first.ingestion_timestamp").alias("valid_from"),
        F.col("following.ingestion_timestamp").alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
        "loads",
    )


def industry_year_trends(raw: DataFrame, all_industries: str = "T") -> DataFrame:
    """Each industry's totals over all areas by year, against the year before and all industries.

    Works on the current row of each natural key. Codes are taken as they are; the
    totals of ``all_industries`` are what the table says under that code.
    """
    totals = (
        raw_latest_per_key(raw)
        .where("anzsic_code IS NOT NULL AND observation_year IS NOT NULL")
        .groupBy("anzsic_code", "observation_year")
        .agg(
            F.count_distinct("area_code").alias("areas"),
            F.sum("geographic_count").alias("geo_total"),
            F.sum("economic_count").alias("ec_total"),
        )
    )
    earlier = totals.select(
        "anzsic_code",
        (F.col("observation_year").cast("long") + 1).alias("observation_year"),
        F.col("geo_total").alias("geo_before"),
        F.col("ec_total").alias("ec_before"),
    )
    every = totals.where(F.col("anzsic_code") == all_industries)
    every = every.select("observation_year", F.col("geo_total").alias("geo_of_all"))
    change = F.col("geo_total") - F.col("geo_before")
    return (
        totals.join(earlier, ["anzsic_code", "observation_year"], "left")
        .join(every, "observation_year", "left")
        .select(
            "anzsic_code",
            F.col("observation_year").cast("int").alias("observation_year"),
            "areas",
            "geo_total",
            "ec_total",
            change.alias("geo_change"),
            (F.col("ec_total") - F.col("ec_before")).alias("ec_change"),
            (change / F.nullif("geo_before", F.lit(0))).alias("geo_growth"),
            (F.col("geo_total") / F.nullif("geo_of_all", F.lit(0))).alias("geo_share"),
        )
    )


UNIT_COUNT_REVISIONS_SQL = """
WITH counted AS (
  SELECT * FROM raw_units
  QUALIFY row_number() OVER (PARTITION BY anzsic_code, area_code, observation_year, ingestion_timestamp ORDER BY record_id DESC) = 1),
marked AS (
  SELECT *, CASE WHEN row_number() OVER k = 1 OR geographic_count IS DISTINCT FROM lag(geographic_count) OVER k
                   OR economic_count IS DISTINCT FROM lag(economic_count) OVER k THEN 1 ELSE 0 END AS changed
  FROM counted WINDOW k AS (PARTITION BY anzsic_code, area_code, observation_year ORDER BY record_id)),
numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY anzsic_code, area_code, observation_year ORDER BY record_id) AS version FROM marked),
versions AS (
  SELECT anzsic_code, area_code, observation_year, CAST(version AS BIGINT) AS version,
         arg_min(ROW(geographic_count, economic_count, ingestion_timestamp), record_id) AS r,
         min(record_id) AS first_record_id, count(*) AS loads
  FROM numbered GROUP BY ALL)
SELECT anzsic_code, area_code, observation_year, version, r[1], r[2], first_record_id, r[3],
       lead(r[3]) OVER k, lead(version) OVER k IS NULL, loads
FROM versions WINDOW k AS (PARTITION BY anzsic_code, area_code, observation_year ORDER BY version)
"""

INDUSTRY_YEAR_TRENDS_SQL = """
WITH latest AS (
  SELECT * FROM raw_units
  QUALIFY row_number() OVER (PARTITION BY anzsic_code, area_code, observation_year ORDER BY record_id DESC) = 1),
t AS (
  SELECT anzsic_code, observation_year, count(DISTINCT area_code) AS areas,
         CAST(sum(geographic_count) AS BIGINT) AS geo, CAST(sum(economic_count) AS BIGINT) AS ec
  FROM latest WHERE anzsic_code IS NOT NULL AND observation_year IS NOT NULL GROUP BY ALL)
SELECT t.anzsic_code, t.observation_year, t.areas, t.geo, t.ec, t.geo - b.geo, t.ec - b.ec,
       (t.geo - b.geo) / nullif(b.geo, 0), t.geo / nullif(a.geo, 0)
FROM t LEFT JOIN t b ON b.anzsic_code = t.anzsic_code AND b.observation_year = t.observation_year - 1
       LEFT JOIN t a ON a.anzsic_code = 'T' AND a.observation_year = t.observation_year
"""
