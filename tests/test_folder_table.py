"""Folder tables: create once, append, overwrite, refuse keys, and never show part of a load."""

import pytest
from pyspark.sql import functions as F

from quayside import schemas
from quayside.sinks.folder import DATA, FolderTable, LoadRejected, append_keyed

ROW = (1, "A", "R1", 2024, 1, 2, None)


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW)


def test_create_only_when_absent_and_keep_rows(spark, scratch):
    t = FolderTable(spark, f"{scratch}/raw")
    assert t.create_if_absent(schemas.RAW)
    assert t.read(schema=schemas.RAW).count() == 0
    t.append(_raw(spark, [ROW]))
    assert not t.create_if_absent(schemas.RAW)
    assert t.read(schema=schemas.RAW).count() == 1
    declared = t.schema()
    assert declared["anzsic_code"].metadata["max_length"] == 100
    assert declared["record_id"].metadata["primary_key"] is True
    assert declared["ingestion_timestamp"].metadata["default"] == schemas.LOAD_TIME


def test_values_survive_a_round_trip(spark, scratch):
    t = FolderTable(spark, f"{scratch}/staging")
    t.create_if_absent(schemas.STAGING)
    rows = spark.createDataFrame(
        [
            ("", ' "q""x" ', None, -1, 2147483647, None, None),
            ("ā" * 100, "NULL", 2024, 0, None, None, "NULL_2024"),
        ],
        "anzsic_code string, area_code string, observation_year int, geographic_count int, economic_count int, "
        "ingestion_timestamp timestamp_ntz, area_year_combined string",
    ).withColumn("ingestion_timestamp", F.lit("2025-01-01 00:00:00.123456").cast("timestamp_ntz"))
    t.append(rows)
    t.append(rows)
    back = sorted(t.read(schema=schemas.STAGING).collect(), key=str)
    assert back == sorted(rows.collect() * 2, key=str)


def test_failed_load_leaves_nothing_visible(spark, scratch):
    t = FolderTable(spark, f"{scratch}/raw")
    t.create_if_absent(schemas.RAW)
    t.append(_raw(spark, [ROW]))
    before = t.state()
    # the last partition fails while being written
    bad = spark.range(0, 1000, 1, 4).select(
        F.col("id").alias("record_id"),
        F.when(F.col("id") < 900, F.lit("A")).otherwise(F.raise_error(F.lit("disk went away"))).alias("anzsic_code"),
        F.lit("R").alias("area_code"),
        F.lit(2024).alias("observation_year"),
        F.lit(1).alias("geographic_count"),
        F.lit(1).alias("economic_count"),
        F.lit(None).cast("timestamp_ntz").alias("ingestion_timestamp"),
    )
    with pytest.raises(Exception):
        t.append(bad)
    assert t.read(schema=schemas.RAW).count() == 1
    assert t.state() == before
    import os

    assert not [n for n in os.listdir(f"{scratch}/raw") if n.startswith("_staging")]


def test_overwrite_replaces_in_one_step(spark, scratch):
    t = FolderTable(spark, f"{scratch}/raw")
    t.create_if_absent(schemas.RAW)
    t.append(_raw(spark, [ROW, (2, *ROW[1:])]))
    t.overwrite(_raw(spark, [(9, *ROW[1:])]))
    assert [r["record_id"] for r in t.read(schema=schemas.RAW).collect()] == [9]
    t.append(_raw(spark, [(10, *ROW[1:])]))
    assert sorted(r["record_id"] for r in t.read(schema=schemas.RAW).collect()) == [9, 10]


def test_keyed_append_refuses_present_repeated_and_null_keys(spark, scratch):
    t = FolderTable(spark, f"{scratch}/raw")
    t.create_if_absent(schemas.RAW)
    append_keyed(t, _raw(spark, [ROW, (2, *ROW[1:])]))
    for rows in ([(2, *ROW[1:])], [(3, *ROW[1:]), (3, *ROW[1:])]):
        with pytest.raises(LoadRejected):
            append_keyed(t, _raw(spark, rows))
    nullable = spark.createDataFrame(
        [(None, *ROW[1:])],
        "record_id long, anzsic_code string, area_code string, observation_year int, "
        "geographic_count int, economic_count int, ingestion_timestamp timestamp_ntz",
    )
    with pytest.raises(LoadRejected):
        append_keyed(t, nullable)
    assert sorted(r["record_id"] for r in t.read(schema=schemas.RAW).collect()) == [1, 2]


def test_members_publish_together(spark, scratch):
    t = FolderTable(spark, f"{scratch}/raw")
    t.create_if_absent(schemas.RAW)
    q = spark.createDataFrame([("k", 3, "x", "field_count")], "object_key string, line_no long, line string, reason string")
    t.load({DATA: _raw(spark, [ROW]), "quarantine": q})
    assert t.read(schema=schemas.RAW).count() == 1
    assert t.read("quarantine").count() == 1


def test_compact_keeps_rows_in_one_load(spark, scratch):
    t = FolderTable(spark, f"{scratch}/raw")
    t.create_if_absent(schemas.RAW)
    for i in range(3):
        t.append(_raw(spark, [(i, *ROW[1:])]))
    t.compact(schemas.RAW)
    assert sorted(r["record_id"] for r in t.read(schema=schemas.RAW).collect()) == [0, 1, 2]
    assert len(t._visible()) == 1


def test_what_loads_recorded_outlives_a_new_base(spark, scratch):
    """Finished loads stay known, and declared defaults stay declared, when the rows are replaced."""
    from quayside import schemas

    table = FolderTable(spark, f"{scratch}/t")
    table.create_if_absent(schemas.RAW)
    declared = {f.name: f.metadata for f in table.schema()}
    outcome = spark.createDataFrame([(1, "loaded")], "load_id long, status string")
    table.load({"data": spark.createDataFrame([], schemas.RAW), "outcome": outcome}, tag="load1")
    table.compact()
    assert any(name.endswith("load1") for name in table.state())
    assert table.read("outcome").collect() == outcome.collect()
    table.overwrite(spark.createDataFrame([], schemas.RAW).select(*schemas.RAW.names).selectExpr("*"))
    assert {f.name: f.metadata for f in table.schema()} == declared
