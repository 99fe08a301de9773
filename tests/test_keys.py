"""Dense keys and running totals across many partitions, with one hot group."""

from pyspark.sql import functions as F

from quayside.operators import keys


def test_dense_index_is_dense_and_follows_order(spark):
    # one "object" holds a third of the rows
    rows = [("hot", i) for i in range(3000)] + [(f"k{i % 40}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "object_key string, line_no long").repartition(7)
    out = keys.dense_index(df, ["object_key", "line_no"], "rid", start=101, num_partitions=9)
    got = [(r["object_key"], r["line_no"], r["rid"]) for r in out.collect()]
    got.sort(key=lambda t: t[2])
    assert [t[2] for t in got] == list(range(101, 101 + len(rows)))
    assert [t[:2] for t in got] == sorted(t[:2] for t in got)


def test_dense_index_keeps_identical_rows_apart(spark):
    df = spark.createDataFrame([("a", 1)] * 50 + [("b", 2)] * 3, "k string, v long")
    out = keys.dense_index(df, ["k"], "rid", start=1, num_partitions=4)
    ids = sorted(r["rid"] for r in out.collect())
    assert ids == list(range(1, 54))


def test_running_total_is_exclusive_prefix_sum(spark):
    rows = [(i, i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "o long, w long")
    out = keys.running_total(df, ["o"], "w", "before", num_partitions=6)
    got = {r["o"]: r["before"] for r in out.collect()}
    acc = 0
    for o, w in rows:
        assert got[o] == acc
        acc += w


def test_next_key_of_empty_and_filled_tables(spark):
    empty = spark.createDataFrame([], "record_id long")
    assert keys.next_key(empty) == 1
    assert keys.next_key(spark.range(5).select(F.col("id").alias("record_id"))) == 5


def test_key_gaps(spark):
    from quayside.operators import tables

    ids = [3, 4, 5, 9, 10, 11, 1_000_000, 1_000_002, 1_000_002]
    raw = spark.createDataFrame([(i,) for i in ids], "record_id long")
    got = sorted(tuple(r) for r in tables.raw_key_gaps(raw).collect())
    assert got == [(6, 8, 3), (12, 999_999, 999_988), (1_000_001, 1_000_001, 1)]
