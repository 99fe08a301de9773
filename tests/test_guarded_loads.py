"""Loads lose no line, leave nothing behind and use no key twice."""

import datetime as dt
import os

import pytest

from quayside import schemas
from quayside.operators import keys
from quayside.plans import loads
from quayside.session import checkpoint_root
from quayside.sinks.folder import CLAIMS, ConcurrentLoad, FolderTable, LoadRejected

HEADER = b"anzsic06,Area,year,geo_count,ec_count\n"


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def sizes_below(folder):
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if os.path.getsize(os.path.join(at, f)) > 20_000}


def test_a_load_leaves_no_rows_behind(spark, scratch):
    write(f"{scratch}/in/a.csv", HEADER + b"".join(b"A%d,R%d,2024,%d,1\n" % (i, i, i) for i in range(50_000)))
    write(f"{scratch}/in/b.csv", HEADER + b"".join(b"A%d,R%d,2024,%d,1\n" % (i, i, i) for i in range(50_000)) + b"A")
    raw = FolderTable(spark, f"{scratch}/raw")
    root = checkpoint_root(spark).removeprefix("file:")
    before = sizes_below(root)
    assert loads.raw_ingest_file(spark, f"{scratch}/in/a.csv", raw).rows == 50_000
    assert sizes_below(root) == before
    stored = sizes_below(f"{scratch}/raw")
    assert stored
    with pytest.raises(LoadRejected, match="line 50002"):
        loads.raw_ingest_file(spark, f"{scratch}/in/b.csv", raw)
    assert sizes_below(root) == before and sizes_below(f"{scratch}/raw") == stored


def test_places_follow_the_order_within_groups(spark):
    # one group holds most rows, and the numbers have large jumps
    rows = [("hot", i if i < 2000 else 10**15 + 7 * i) for i in range(4000)] + [(f"k{i % 50}", i) for i in range(1000)]
    df = spark.createDataFrame(rows, "object_key string, line_no long").repartition(5)
    got = keys.positions(df, "line_no", "place", within=("object_key",), num_partitions=9).collect()
    for key in {"hot", "k0", "k49"}:
        mine = sorted((r["place"], r["line_no"]) for r in got if r["object_key"] == key)
        assert mine == list(enumerate(sorted(n for k, n in rows if k == key)))
    one = keys.positions(df.where("object_key = 'hot'"), "line_no", "place", num_partitions=1).collect()
    assert sorted(r["place"] for r in one) == list(range(4000))
    assert keys.positions(df.where("false"), "line_no", "place").count() == 0


def row(key, day=None):
    return (key, "A", "R", 2024, 1, 1, day)


def test_a_refused_load_tells_the_columns(spark, scratch, caplog):
    # made-up rows for the test
    write(f"{scratch}/in/a.csv", HEADER + b"A,R,2024,x,1\nA,R,2024,x,1\nA,R,y,1,1\nA,R\n")
    with pytest.raises(LoadRejected, match="line 2"):
        loads.raw_ingest_file(spark, f"{scratch}/in/a.csv", FolderTable(spark, f"{scratch}/raw"))
    assert "field_count: 1, geographic_count: 2, observation_year: 1" in caplog.text


def test_repeated_loads_are_removed_in_one_step(spark, scratch):
    table = FolderTable(spark, f"{scratch}/t")
    table.create_if_absent(schemas.RAW)
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    table.append(spark.createDataFrame([row(1, first), row(2, first), row(3, second), row(4)], schemas.RAW))
    before = len(table.state())
    assert [tuple(r) for r in loads.remove_repeated_loads(table).collect()] == [(second, first)]
    assert sorted(r["record_id"] for r in table.read(schema=schemas.RAW).collect()) == [1, 2, 4]
    assert loads.remove_repeated_loads(table).isEmpty() and len(table.state()) == before + 1


def test_the_largest_key_comes_from_footers(spark, scratch):
    table = FolderTable(spark, f"{scratch}/t")
    assert table.largest("record_id", schemas.RAW) is None
    table.create_if_absent(schemas.RAW)
    assert table.largest("record_id", schemas.RAW) is None
    table.append(spark.createDataFrame([row(5), row(9)], schemas.RAW))
    table.append(spark.createDataFrame([row(7)], schemas.RAW))
    assert table.largest("record_id", schemas.RAW) == 9


def test_of_two_loads_from_one_state_one_is_refused(spark, scratch):
    table = FolderTable(spark, f"{scratch}/t")
    table.create_if_absent(schemas.RAW)
    state = table.state()
    rows = spark.createDataFrame([row(1)], schemas.RAW)
    table.append(rows, tag="first", based_on=state)
    with pytest.raises(ConcurrentLoad):
        table.append(rows, tag="second", based_on=state)
    # another writer has claimed the next number and is about to publish
    state = table.state()
    table._files.create_new(f"{table.path}/{CLAIMS}/{table._next_sequence():012d}")
    table.append(rows, tag="third", based_on=state)
    assert table.read(schema=schemas.RAW).count() == 2
    assert not table._files.create_new(f"{table.path}/{CLAIMS}/{1:012d}")
