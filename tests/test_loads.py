"""The load jobs on small landing tables built here, including malformed objects."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.plans import loads
from quayside.sinks.folder import FolderTable, LoadRejected
from quayside.sources.landing import ObjectNotFound
from quayside.sources.tables import Landing

# A made-up bucket with made-up objects, including malformed ones, for these tests.
BUCKET = "bucket-a"
HEADER = "anzsic06,Area,year,geo_count,ec_count"
OBJECTS = {
    "in/good.csv": [HEADER, "A,R1,2024,1,2", "B,R2,2023,3,4", "A,R1,2024,1,2"],
    "in/swapped.csv": ["anzsic06,Area,year,ec_count,geo_count", "C,R3,+02022, 5 ,6"],
    "in/bad.csv": [HEADER, "D,R4,2021,7,8", "D,R4,20x1,7,8"],
    "in/long.csv": [HEADER, f"{'E' * 101},R5,2020,1,1"],
    "in/empty.csv": [HEADER],
}
T = "2025-01-01 00:00:00"


@pytest.fixture
def land(spark):
    objects = spark.createDataFrame(
        [(k, BUCKET, dt.datetime(2024, 3, i + 1), "exporter") for i, k in enumerate(sorted(OBJECTS))],
        "object_key string, bucket string, arrived_at timestamp, producer string",
    )
    lines = spark.createDataFrame(
        [(k, (n + 1) * 10, line) for k, ls in OBJECTS.items() for n, line in enumerate(ls)],
        "object_key string, line_no long, line string",
    )
    return Landing(objects, lines)


def uri(key):
    return f"s3://{BUCKET}/{key}"


def _ids(table):
    return sorted(r["record_id"] for r in table.read(schema=schemas.RAW).collect())


def test_raw_ingest_keys_continue_and_repeat(spark, land, scratch):
    t = FolderTable(spark, f"{scratch}/raw")
    first = loads.raw_ingest(land, uri("in/good.csv"), t, T)
    assert (first.rows, first.first_record_id, first.last_record_id) == (3, 1, 3)
    loads.raw_ingest(land, uri("in/good.csv"), t, T)
    assert _ids(t) == list(range(1, 7))
    rows = sorted(tuple(r)[:6] for r in t.read(schema=schemas.RAW).collect())
    assert rows[0] == (1, "A", "R1", 2024, 1, 2)


def test_raw_ingest_binds_by_position(spark, land, scratch):
    t = FolderTable(spark, f"{scratch}/raw")
    loads.raw_ingest(land, uri("in/swapped.csv"), t, T)
    (row,) = t.read(schema=schemas.RAW).collect()
    assert (row["observation_year"], row["geographic_count"], row["economic_count"]) == (2022, 5, 6)


@pytest.mark.parametrize(
    "key, error",
    [("in/bad.csv", LoadRejected), ("in/long.csv", LoadRejected), ("in/missing.csv", ObjectNotFound), ("IN/GOOD.CSV", ObjectNotFound)],
)
def test_raw_ingest_failures_change_nothing(spark, land, scratch, key, error):
    t = FolderTable(spark, f"{scratch}/raw")
    loads.raw_ingest(land, uri("in/good.csv"), t, T)
    with pytest.raises(error):
        loads.raw_ingest(land, uri(key), t, T)
    assert _ids(t) == [1, 2, 3]


def test_staging_transform_appends_labelled_rows(spark, land, scratch):
    t = FolderTable(spark, f"{scratch}/staging")
    loads.staging_transform(land, uri("in/bad.csv"), t, T)
    loads.staging_transform(land, uri("in/bad.csv"), t, T)
    rows = sorted((tuple(r) for r in t.read(schema=schemas.STAGING).collect()), key=str)
    stamp = dt.datetime(2025, 1, 1)
    want = [("D", "R4", 2021, 7, 8, stamp, "R4_2021"), ("D", "R4", None, 7, 8, stamp, None)] * 2
    assert rows == sorted(want, key=str)
    with pytest.raises(LoadRejected):
        loads.staging_transform(land, uri("in/long.csv"), t, T)
    assert t.read(schema=schemas.STAGING).count() == 4


def test_one_load_time_per_run_without_a_fixed_time(spark, land, scratch):
    t = FolderTable(spark, f"{scratch}/staging")
    loads.staging_transform(land, uri("in/good.csv"), t)
    assert t.read(schema=schemas.STAGING).select("ingestion_timestamp").distinct().count() == 1


def _requests(spark):
    rows = [
        (1, schemas.RAW_JOB, uri("in/good.csv"), dt.datetime(2024, 4, 1, 12)),
        (2, schemas.RAW_JOB, uri("in/bad.csv"), dt.datetime(2024, 4, 2)),
        (3, schemas.RAW_JOB, uri("in/nope.csv"), dt.datetime(2024, 4, 3)),
        (4, schemas.RAW_JOB, uri("in/empty.csv"), dt.datetime(2024, 4, 4)),
        (5, schemas.RAW_JOB, uri("in/good.csv"), dt.datetime(2024, 4, 5)),
        (6, schemas.STAGING_JOB, uri("in/bad.csv"), dt.datetime(2024, 4, 1)),
        (7, schemas.RAW_JOB, uri("in/swapped.csv"), dt.datetime(2024, 4, 5)),
    ]
    return spark.createDataFrame(rows, "run_id long, job string, input_path string, requested_at timestamp").withColumns(
        {"database_name": F.lit("db"), "target_table": F.lit("t"), "connection_name": F.lit("c")}
    )


def test_quarantine_publishes_both_tables(spark, land, scratch):
    t = FolderTable(spark, f"{scratch}/raw")
    loads.raw_ingest_with_quarantine(land, t, T)
    # good.csv 3 lines, swapped.csv 1, bad.csv 1 of 2
    assert _ids(t) == list(range(1, 6))
    reasons = sorted(r["reason"] for r in t.read(loads.QUARANTINE).collect())
    assert reasons == ["bad_integer", "value_too_long"]


def test_upsert_and_merge_by_natural_key(spark, land, scratch):
    raw = FolderTable(spark, f"{scratch}/raw")
    loads.raw_ingest(land, uri("in/good.csv"), raw, "2024-01-01 00:00:00")
    loads.raw_upsert_natural_key(land, uri("in/good.csv"), raw, T)
    got = sorted((r["record_id"], str(r["ingestion_timestamp"])) for r in raw.read(schema=schemas.RAW).collect())
    assert got == [(1, "2025-01-01 00:00:00"), (2, "2025-01-01 00:00:00"), (3, "2025-01-01 00:00:00")]

    staging = FolderTable(spark, f"{scratch}/staging")
    loads.staging_transform(land, uri("in/bad.csv"), staging, "2024-01-01 00:00:00")
    loads.staging_merge_by_natural_key(land, uri("in/bad.csv"), staging, T)
    rows = sorted((r["observation_year"] or 0, str(r["ingestion_timestamp"])) for r in staging.read(schema=schemas.STAGING).collect())
    # the NULL-year row never matches, so the old one stays beside the new one
    assert rows == [(0, "2024-01-01 00:00:00"), (0, "2025-01-01 00:00:00"), (2021, "2025-01-01 00:00:00")]
