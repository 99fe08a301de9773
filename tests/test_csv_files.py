"""Stored files read as lines keep every object's line order across splits."""

import os

import pytest
from pyspark.errors import AnalysisException

from quayside import schemas
from quayside.plans import loads
from quayside.sinks.folder import FolderTable, LoadRejected

HEADER = "anzsic06,Area,year,geo_count,ec_count\n"


def written(folder, contents):
    for name, text in contents.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)


def test_one_file_is_loaded_strictly_by_path(spark, scratch):
    # made-up objects for the test
    written(scratch, {
        "in/good.csv": HEADER + "".join(f"A{i},R{i},2024,{i},1\r\n" for i in range(3000)) + 'B,"R\n\r""1""",2023,1,2\nC,R,2023,1,2\n',
        "in/bad.csv": HEADER + 'A,R,2024,1,1\nB,"R,2023,1,2\n',
        "in/header.csv": HEADER,
        "in/empty.csv": "",
    })
    raw = FolderTable(spark, f"{scratch}/raw")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        result = loads.raw_ingest_file(spark, f"file://{scratch}/in/good.csv", raw)
        assert (result.rows, result.last_record_id) == (3002, 3002)
        rows = raw.read(schema=schemas.RAW).orderBy("record_id").collect()
        assert [r["area_code"] for r in rows] == [f"R{i}" for i in range(3000)] + ['R\n\r"1"', "R"]
        with pytest.raises(LoadRejected):
            loads.raw_ingest_file(spark, f"file://{scratch}/in/bad.csv", raw)
        with pytest.raises(AnalysisException):
            loads.raw_ingest_file(spark, f"file://{scratch}/in/none.csv", raw)
        for nothing in ("header", "empty"):
            assert loads.raw_ingest_file(spark, f"file://{scratch}/in/{nothing}.csv", raw).rows == 0
        assert raw.read(schema=schemas.RAW).count() == 3002
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
