"""Areas whose mix of industries is alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.industries import ALL_INDUSTRIES
from quayside.operators.tables import raw_latest_per_key

# Areas that one side of a comparison holds: with 1,000 industry codes, 8 MB.
GROUP_AREAS = 1024
_FOUND = "area_code string, similar_area string, similarity double"


def _matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Unit-length profiles as rows, with a column for each industry that any of the tables has."""
    counts = [np.diff(t["codes"].combine_chunks().offsets.to_numpy()) for t in tables]
    codes = [t["codes"].combine_chunks().flatten().to_numpy(zero_copy_only=False) for t in tables]
    known, column = np.unique(np.concatenate(codes).astype(str), return_inverse=True)
    made = []
    for table, sizes, at in zip(tables, counts, np.split(column, [len(codes[0])]), strict=True):
        matrix = np.zeros((table.num_rows, len(known)))
        matrix[np.repeat(np.arange(table.num_rows), sizes), at] = table["employees"].combine_chunks().flatten().to_numpy()
        made.append(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    return made


def similar_areas(raw: DataFrame, k: int = 10, group_areas: int = GROUP_AREAS) -> DataFrame:
    """The up to ``k`` areas most like each area, by the cosine between their employees by industry.

    Profiles sum the current row of each natural key over all years. Areas are dealt into
    groups, and each task compares two groups, of which it keeps ``k`` candidates for each area. So
    the work grows with the square of the number of areas, but not with the number of rows.
    Similarities are rounded to 6 decimals; ties go to the smaller area code.
    """
    profiles = (
        raw_latest_per_key(raw)
        .where((F.col("anzsic_code") != ALL_INDUSTRIES) & F.col("area_code").isNotNull())
        .groupBy("area_code", "anzsic_code")
        .agg(F.sum("economic_count").alias("employees"))
        .where("employees != 0")
        .groupBy("area_code")
        .agg(F.collect_list(F.struct("anzsic_code", F.col("employees").cast("double").alias("employees"))).alias("profile"))
        .select("area_code", F.col("profile.anzsic_code").alias("codes"), F.col("profile.employees").alias("employees"))
    )
    areas = raw.agg(F.approx_count_distinct("area_code")).first()[0]
    groups = areas // group_areas + 1
    own = F.pmod(F.xxhash64("area_code"), F.lit(groups)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    left = profiles.select("*", own.alias("mine"), others.alias("theirs"))
    right = profiles.select("*", own.alias("theirs"), others.alias("mine"))

    def nearest(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        if not mine.num_rows or not theirs.num_rows:
            return pa.table({"area_code": pa.array([], "string"), "similar_area": pa.array([], "string"), "similarity": pa.array([], "double")})
        theirs = theirs.sort_by("area_code")
        a, b = _matrices(mine, theirs)
        alike = np.round(a @ b.T, 6)
        names, other_names = (t["area_code"].to_numpy().astype(str) for t in (mine, theirs))
        alike[names[:, None] == other_names] = 0
        best = np.argsort(-alike, axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(alike, best, axis=1)
        row, place = np.nonzero(found > 0)
        return pa.table({"area_code": names[row], "similar_area": other_names[best[row, place]], "similarity": found[row, place]})

    found = left.groupBy("mine", "theirs").cogroup(right.groupBy("mine", "theirs")).applyInArrow(nearest, _FOUND)
    order = Window.partitionBy("area_code").orderBy(F.desc("similarity"), "similar_area")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "area_code", "position", "similar_area", "similarity"
    )


SIMILAR_AREAS_SQL = """
WITH latest AS (
  SELECT * FROM raw_units
  QUALIFY row_number() OVER (PARTITION BY anzsic_code, area_code, observation_year ORDER BY record_id DESC) = 1),
p AS (
  SELECT area_code, anzsic_code, CAST(sum(economic_count) AS DOUBLE) AS n FROM latest
  WHERE anzsic_code <> 'T' AND area_code IS NOT NULL GROUP BY ALL HAVING sum(economic_count) <> 0),
size AS (SELECT area_code, sqrt(sum(n * n)) AS size FROM p GROUP BY area_code),
pairs AS (
  SELECT a.area_code, b.area_code AS similar_area, sum(a.n * b.n) AS product
  FROM p a JOIN p b ON a.anzsic_code = b.anzsic_code AND a.area_code <> b.area_code GROUP BY ALL),
alike AS (
  SELECT area_code, similar_area, round(product / (s.size * o.size), 6) AS similarity
  FROM pairs JOIN size s USING (area_code) JOIN size o ON o.area_code = similar_area)
SELECT area_code, CAST(row_number() OVER (PARTITION BY area_code ORDER BY similarity DESC, similar_area) AS INTEGER) AS position,
       similar_area, similarity
FROM alike WHERE similarity > 0 QUALIFY position <= 10
"""
