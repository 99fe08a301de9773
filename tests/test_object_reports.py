"""Values of the jobs on one stored object, over small tables written here."""

import datetime as dt

import pytest

from quayside import schemas
from quayside.operators import constraints
from quayside.plans import reports
from quayside.sources import landing

# Made-up objects for these tests.
BUCKET = "bucket-a"
HEADER = "anzsic06,Area,year,geo_count,ec_count"
OBJECTS = {
    "good.csv": [HEADER, "A,R1,2024,1,2", 'B,"R,2",2023,3,', "A,R1,2024,5,6", ",R4,2022,7,8"],
    "bad.csv": [HEADER, "D,R4,2021,7,8", "D,R4,20x1,7,8"],
}
GOOD = [("A", "R1", 2024, 1, 2), ("B", "R,2", 2023, 3, None), ("A", "R1", 2024, 5, 6), (None, "R4", 2022, 7, 8)]
TIME = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    objects = [(key, BUCKET, TIME, "exporter") for key in OBJECTS]
    lines = [(key, 10 * n + 10, line) for key, lines in OBJECTS.items() for n, line in enumerate(lines)]
    raw = [(41, "B", "R,2", 2023, 9, 9, TIME), (7, "Z", "R9", 2020, 0, 0, TIME)]
    spark.createDataFrame(objects, "object_key string, bucket string, arrived_at timestamp, producer string").write.parquet(
        f"{folder}/landing_objects.parquet"
    )
    spark.createDataFrame(lines, "object_key string, line_no long, line string").write.parquet(f"{folder}/landing_lines.parquet")
    spark.createDataFrame(raw, schemas.RAW).write.parquet(f"{folder}/raw_units.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stored_lines(spark, folder):
    wanted = [(10 * n + 10, line) for n, line in enumerate(OBJECTS["good.csv"])]
    assert rows(reports.scan_object_store(spark, folder, BUCKET, "good.csv")) == wanted
    assert rows(reports.scan_object_store(spark, folder, uri=f"s3://{BUCKET}/good.csv")) == wanted
    with pytest.raises(landing.ObjectNotFound):
        reports.scan_object_store(spark, folder, "bucket-b", "good.csv")


def test_strict_scan(spark, folder):
    assert rows(reports.scan_csv_strict(spark, folder, "good.csv")) == sorted(GOOD, key=str)
    with pytest.raises(landing.ScanRefused, match="30"):
        reports.scan_csv_strict(spark, folder, "bad.csv")


def test_defaults_fill_only_what_is_left_out(spark, folder):
    filled = reports.fill_column_defaults(spark, folder, "good.csv", at="2025-01-01 00:00:00")
    assert rows(filled) == sorted([(*row, TIME) for row in GOOD], key=str)
    none = filled.selectExpr("* EXCEPT (ingestion_timestamp)", "cast(null AS timestamp) AS ingestion_timestamp")
    again = reports.columns.fill_column_defaults(none, schemas.RAW, "2025-01-01 00:00:00", skip=["record_id"])
    assert {r.ingestion_timestamp for r in again.collect()} == {None}


def test_keys_follow_the_largest_in_file_order(spark, folder):
    assert rows(reports.assign_surrogate_key(spark, folder, "good.csv")) == [(42 + n, *row) for n, row in enumerate(GOOD)]


def test_broken_keys(spark, folder):
    found = reports.check_primary_key(spark, folder, "good.csv")
    assert rows(found) == sorted([("A", "R1", 2024, 0, 2), ("B", "R,2", 2023, 1, 1), (None, "R4", 2022, 0, 1)], key=str)
    raw = spark.read.parquet(f"{folder}/raw_units.parquet")
    constraints.require_primary_key(raw, raw.limit(0))
    with pytest.raises(constraints.KeyViolation):
        constraints.require_primary_key(raw, raw)


def test_preview(spark, folder, capsys):
    wanted = {(*row, TIME, label) for row, label in zip(GOOD, ["R1_2024", "R,2_2023", "R1_2024", "R4_2022"], strict=True)}
    assert set(rows(reports.preview_rows(spark, folder, "good.csv"))) == wanted
    assert len(rows(reports.preview_rows(spark, folder, "good.csv", n=2))) == 2
    assert "area_year_combined" in capsys.readouterr().out


def test_headers_are_found_without_a_broadcast_too(spark, folder):
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    joined = landing.data_lines(lines, max_broadcast_rows=0)
    assert rows(joined) == rows(landing.data_lines(lines)) == rows(lines.where("line_no > 10"))
