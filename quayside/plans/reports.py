"""Ready-made jobs over a folder of landing and target tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``landing_lines``, ``landing_objects``, ``load_requests``, ``raw_units``,
``staged_units``, one Parquet file or folder each) and returns a DataFrame.
These jobs only read; the loaders that write are in
:mod:`quayside.plans.loads`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.values import plain_decimal
from quayside.operators import audits, columns, constraints, deliveries, forecasts, history, industries, keys
from quayside.operators import repairs, repeated_loads, similar_areas as areas, spellings, tables, transfers
from quayside.plans import curation
from quayside.session import work_folder
from quayside.sinks import csv_export
from quayside.sources import landing
from quayside.sources.tables import Landing, read_lines, read_table

# The job's defaults: the landing bucket, the full export object and the
# fixed load time used when a run must be repeatable.
DEFAULT_BUCKET = "stats-landing-zone-7"
FULL_EXPORT_KEY = "exports/unit-counts/full/unit_counts_all_industries_all_areas.csv"
DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"
DELTA_PREFIX = "exports/unit-counts/delta/"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder)


def _object(spark: SparkSession, folder: str, key: str) -> DataFrame:
    return landing.object_lines(_lines(spark, folder), key)


# -- sources --------------------------------------------------------------


def scan_object_store(
    spark: SparkSession, folder: str, bucket: str = DEFAULT_BUCKET, key: str = FULL_EXPORT_KEY, uri: str | None = None
) -> DataFrame:
    land = Landing.read(spark, folder)
    if uri is not None:
        return landing.scan_object_store(land.lines, land.objects, uri=uri)
    return landing.scan_object_store(land.lines, land.objects, bucket=bucket, key=key)


def scan_csv_schema(spark: SparkSession, folder: str, key: str = FULL_EXPORT_KEY) -> DataFrame:
    return landing.scan_csv_schema(_object(spark, folder, key))


def scan_csv_strict(spark: SparkSession, folder: str, key: str = FULL_EXPORT_KEY) -> DataFrame:
    return landing.scan_csv_strict(_object(spark, folder, key))


# -- column operators on one object -------------------------------------------


def rename_columns(spark: SparkSession, folder: str, key: str = FULL_EXPORT_KEY) -> DataFrame:
    return columns.rename_columns(scan_csv_schema(spark, folder, key))


def add_ingestion_timestamp(
    spark: SparkSession, folder: str, key: str = FULL_EXPORT_KEY, at: str | dt.datetime | None = DEFAULT_LOAD_TIME
) -> DataFrame:
    return columns.add_ingestion_timestamp(rename_columns(spark, folder, key), at)


def fill_column_defaults(
    spark: SparkSession, folder: str, key: str = FULL_EXPORT_KEY, at: str | dt.datetime | None = DEFAULT_LOAD_TIME
) -> DataFrame:
    rows = columns.rename_columns(scan_csv_strict(spark, folder, key))
    filled = columns.fill_column_defaults(rows, schemas.RAW, at, skip=["record_id"])
    return filled.select(*schemas.DATA_COLUMNS, "ingestion_timestamp")


def preview_rows(
    spark: SparkSession, folder: str, key: str = FULL_EXPORT_KEY, at: str | dt.datetime | None = DEFAULT_LOAD_TIME, n: int = 5
) -> DataFrame:
    """The staging job's preview: its schema and ``n`` untruncated rows, logged."""
    from quayside.plans.loads import preview

    rows = columns.staging_rows(scan_csv_schema(spark, folder, key), at)
    return preview(rows, n)


def staging_rows(
    spark: SparkSession, folder: str, key: str = FULL_EXPORT_KEY, at: str | dt.datetime | None = DEFAULT_LOAD_TIME
) -> DataFrame:
    """The rows the staging job appends for one object (rename, stamp, label, project)."""
    return columns.staging_rows(scan_csv_schema(spark, folder, key), at)


def assign_surrogate_key(spark: SparkSession, folder: str, key: str = FULL_EXPORT_KEY) -> DataFrame:
    """One object's strict rows numbered in file order after the target's largest key.

    Lines are parsed as the result is computed, which fails if one is refused.
    """
    start = keys.next_key(read_table(spark, folder, "raw_units"))
    placed = keys.positions(_object(spark, folder, key), "line_no", "place").where("place > 0")
    numbered = placed.withColumn("record_id", F.col("place") + (start - 1))
    rows = landing.require_accepted(landing.strict_rows(numbered, keep=["object_key", "line_no", "record_id"]))
    return columns.rename_columns(rows).select("record_id", *schemas.DATA_COLUMNS)


def check_primary_key(
    spark: SparkSession, folder: str, key: str = FULL_EXPORT_KEY, key_columns: list[str] | None = None
) -> DataFrame:
    raw = read_table(spark, folder, "raw_units")
    new = columns.rename_columns(scan_csv_strict(spark, folder, key))
    return constraints.check_primary_key(raw, new, key_columns)


# -- all objects ------------------------------------------------------------


def map_columns_by_position(spark: SparkSession, folder: str) -> DataFrame:
    rows = landing.lenient_rows(landing.data_lines(_lines(spark, folder)), keep=["object_key", "line_no"])
    return columns.map_columns_by_position(rows, schemas.DATA_COLUMNS, start=2)


def cast_int_to_string(spark: SparkSession, folder: str) -> DataFrame:
    rows = landing.lenient_rows(landing.data_lines(_lines(spark, folder)), keep=["object_key", "line_no"])
    return rows.select(
        "object_key",
        "line_no",
        plain_decimal(F.col("year")).alias("year_text"),
        plain_decimal(F.col("geo_count")).alias("geo_count_text"),
        plain_decimal(F.col("ec_count")).alias("ec_count_text"),
    )


def strict_reject_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.strict_reject_lines(_lines(spark, folder))


def lenient_nulled_fields(spark: SparkSession, folder: str) -> DataFrame:
    return audits.lenient_nulled_fields(_lines(spark, folder))


def reader_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return audits.reader_disagreements(_lines(spark, folder))


def object_load_preflight(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing.read(spark, folder)
    return audits.object_load_preflight(land.objects, land.lines)


def header_mismatch_objects(spark: SparkSession, folder: str) -> DataFrame:
    return audits.header_mismatch_objects(_lines(spark, folder))


def object_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing.read(spark, folder)
    return audits.object_control_totals(land.objects, land.lines)


def text_hygiene_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.text_hygiene_report(_lines(spark, folder))


def object_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.object_duplicate_keys(_lines(spark, folder))


def enforce_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return audits.enforce_column_types(_lines(spark, folder))


def repair_refused_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Values of all refused lines that can be repaired.

    They are stored first, with the text of every line and why it is still refused, for someone to look into.
    """
    written = work_folder(spark, "repairs")
    repairs.repair_refused_lines(_lines(spark, folder)).write.parquet(written)
    return spark.read.parquet(written).select("object_key", "line_no", "repaired", *schemas.DATA_COLUMNS)


def producer_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing.read(spark, folder)
    return deliveries.producer_quality_report(land.objects, land.lines, read_table(spark, folder, "upload_chunks"))


# -- target tables ------------------------------------------------------------


def select_target_order(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_units")
    return columns.add_area_year_label(raw).transform(columns.select_target_order, schemas.STAGING)


def concat_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    return tables.concat_composite_key(read_table(spark, folder, "raw_units"))


def raw_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_load_summary(read_table(spark, folder, "raw_units"))


def raw_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_repeated_rows(read_table(spark, folder, "raw_units"))


def staging_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.staging_repeated_rows(read_table(spark, folder, "staged_units"))


def raw_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_latest_per_key(read_table(spark, folder, "raw_units"))


def staging_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return tables.staging_latest_per_key(read_table(spark, folder, "staged_units"))


def raw_staging_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_staging_mismatches(read_table(spark, folder, "raw_units"), read_table(spark, folder, "staged_units"))


def unit_count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return history.unit_count_revisions(read_table(spark, folder, "raw_units"))


def industry_year_trends(spark: SparkSession, folder: str) -> DataFrame:
    return history.industry_year_trends(read_table(spark, folder, "raw_units"))


def area_specialisation(spark: SparkSession, folder: str) -> DataFrame:
    return industries.area_specialisation(read_table(spark, folder, "raw_units"))


def industry_hierarchy_check(spark: SparkSession, folder: str) -> DataFrame:
    return industries.industry_hierarchy_check(read_table(spark, folder, "raw_units"))


def similar_areas(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return areas.similar_areas(read_table(spark, folder, "raw_units"), k)


def unit_count_forecast(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    return forecasts.unit_count_forecast(read_table(spark, folder, "raw_units"), year)


def code_spelling_map(spark: SparkSession, folder: str) -> DataFrame:
    return spellings.code_spelling_map(read_table(spark, folder, "raw_units"), read_table(spark, folder, "staged_units"))


def raw_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's current rows, written as CSV files and read back from them."""
    written = work_folder(spark, "export")
    csv_export.export_csv(read_table(spark, folder, "raw_units"), written)
    return csv_export.read_exported(spark, written)


def raw_key_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tables.raw_key_gaps(read_table(spark, folder, "raw_units"))


def raw_drop_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table without loads whose rows an earlier load has already."""
    return repeated_loads.drop_repeated_loads(read_table(spark, folder, "raw_units"))


def object_transfer_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each object arrived whole and unchanged, by its sender's chunk records."""
    land = Landing.read(spark, folder)
    return transfers.object_transfer_audit(land.objects, land.lines, read_table(spark, folder, "upload_chunks"))


def curated_unit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis table of all objects, written by year and read back."""
    written = work_folder(spark, "curated")
    curation.write_curated(Landing.read(spark, folder), written)
    year = "observation_year"
    rows = spark.read.parquet(f"{written}/units").withColumn(year, F.col(year).cast("int"))
    return rows.select(*schemas.DATA_COLUMNS, "object_key", "line_no")


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return tables.approx_column_profile(read_table(spark, folder, "staged_units"))


# -- load requests ---------------------------------------------------------------


def load_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What every triggered request would do, run in order: status, reason, rows and keys."""
    from quayside.plans import batches

    land = Landing.read(spark, folder)
    requests = read_table(spark, folder, "load_requests")
    start = keys.next_key(read_table(spark, folder, "raw_units"))
    plan = batches.plan_loads(batches.requests_as_loads(requests, land.objects), land.lines, start)
    return plan.select(
        F.col("load_id").alias("run_id"), "job", "status", "reason", "rows_loaded", "first_record_id", "last_record_id"
    )


def unloaded_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Listed objects that no request of a job has loaded, with that job's request count."""
    outcomes = load_request_outcomes(spark, folder)
    requests = read_table(spark, folder, "load_requests").select("run_id", "input_path")
    objects = read_table(spark, folder, "landing_objects")
    from quayside.plans.batches import listed_uris

    named = outcomes.join(requests, "run_id").join(listed_uris(objects), F.col("input_path") == F.col("uri"))
    per_job = named.groupBy("object_key", "job").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
    )
    jobs = F.array(F.lit(schemas.RAW_JOB), F.lit(schemas.STAGING_JOB))
    pairs = objects.select("object_key", "arrived_at", F.explode(jobs).alias("job"))
    joined = pairs.join(per_job, ["object_key", "job"], "left")
    return joined.filter(F.coalesce("loaded", F.lit(0)) == 0).select(
        "object_key", "job", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "arrived_at"
    )
