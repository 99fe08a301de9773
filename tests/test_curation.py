"""The analysis table and the clean-up of repeated loads, on small tables made up for the tests."""

import datetime as dt

import pytest

from quayside.operators import transfers
from quayside.plans.curation import curate, write_curated
from quayside.sources.tables import Landing

HEADER = "anzsic06,Area,year,geo_count,ec_count"
RAW = "record_id long, anzsic_code string, area_code string, observation_year int, geographic_count int, economic_count int, ingestion_timestamp timestamp_ntz"


def landed(spark, contents):
    """Objects that arrive a day apart, in the order given."""
    objects = [(key, "b", dt.datetime(2024, 1, 1 + k)) for k, key in enumerate(contents)]
    lines = [(key, n, line) for key, said in contents.items() for n, line in enumerate(said, 1)]
    return Landing(
        spark.createDataFrame(objects, "object_key string, bucket string, arrived_at timestamp"),
        spark.createDataFrame(lines, "object_key string, line_no long, line string"),
    )


def test_columns_by_name_and_latest_arrival(spark, scratch):
    land = landed(spark, {
        "z": [HEADER, "A,R1,2024,1,10", "A,R2,2024,2,20", "A,R2,2024,3,30", ",R1,2024,1,1", "A,R1,2024,x,1"],
        "swapped": ['\ufeff"AREA",anzsic06,year,ec_count,geo_count\r', "R1,A,2024,11,\r", '"R1",a,2024,5,6'],
        "renamed": ["anzsic06,Area,year,geo_count,geo_count", "A,R1,2024,9,9"],
        "unlisted": [HEADER],
    })
    land.objects = land.objects.where("object_key <> 'unlisted'")
    with curate(land) as found:
        assert sorted(map(tuple, found.rows.collect())) == [
            ("A", "R1", 2024, None, 11, "swapped", 2),
            ("A", "R2", 2024, 3, 30, "z", 4),
            ("a", "R1", 2024, 6, 5, "swapped", 3),
        ]
        assert sorted((r["line_no"], r["line"], r["reason"]) for r in found.set_aside.collect()) == [
            (5, ",R1,2024,1,1", "null_key"), (6, "A,R1,2024,x,1", "bad_integer"),
        ]
        assert [r["object_key"] for r in found.left_out.collect()] == ["renamed"]
    write_curated(land, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/units").where("observation_year = 2024").count() == 3


def test_damaged_objects_are_refused(spark):
    land = landed(spark, {"whole": ["h", "é"], "short": ["h"], "longer": ["h", "x"]})
    chunks = [("whole", 1, 2, 5, None), ("short", 1, 2, 4, None), ("longer", 1, 1, 2, None), ("lost", 1, 1, 2, None)]
    chunks = spark.createDataFrame(chunks, "object_key string, first_line_no long, last_line_no long, byte_size long, md5 string")
    found = transfers.object_transfer_audit(land.objects, land.lines, chunks).collect()
    assert {r["object_key"]: r["status"] for r in found} == {
        "whole": "complete", "short": "damaged", "longer": "extra_lines", "lost": "missing",
    }
    transfers.require_whole(land.objects, land.lines, chunks, "whole")
    for key in ("short", "longer", "lost"):
        with pytest.raises(transfers.DamagedObject):
            transfers.require_whole(land.objects, land.lines, chunks, key)
