"""Shard sizes, and the law that the counts are drawn from."""

from math import comb

from pyspark.sql import functions as F

from quayside.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_shards_are_whole_and_even(spark):
    rows = spark.range(1003).withColumn("slot", F.lit("other")).withColumn("block", F.lit(None).cast("string"))
    found = shuffle_into_shards(rows.repartition(7), 24).collect()
    assert sorted(r.id for r in found) == list(range(1003))
    for shard in range(24):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(41 + (shard < 1003 % 24)))
    assert shuffle_into_shards(rows.limit(0), 24).collect() == []
    assert sorted(r.shard for r in shuffle_into_shards(spark.range(2), 3).collect()) == [0, 1]


def test_matrix_margins(spark):
    sizes = spark.createDataFrame([(3, 10), (5, 0), (8, 25), (9, 7)], "block long, size long")
    found = {r.block: r.counts for r in communication_matrix(sizes, [20, 15, 7], 1).collect()}
    assert {block: sum(counts) for block, counts in found.items()} == {3: 10, 5: 0, 8: 25, 9: 7}
    assert [sum(column) for column in zip(*found.values(), strict=True)] == [20, 15, 7]


def test_draws_follow_the_hypergeometric_law(spark):
    """Evenly spaced uniform numbers give each count as often as its probability says."""
    n = 20_000
    drawn = hypergeometric(F.lit(30), F.lit(50), F.lit(20), (F.col("id") + 0.5) / n)
    found = {r.k: r["count"] for r in spark.range(n).select(drawn.alias("k")).groupBy("k").count().collect()}
    for k in range(21):
        assert abs(found.get(k, 0) - n * comb(30, k) * comb(50, 20 - k) / comb(80, 20)) <= 1
