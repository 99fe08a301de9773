"""A uniform shuffle of rows into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from the
distribution that those counts have in a uniform shuffle (multivariate
hypergeometric). Each partition then permutes its rows and deals them out by these
counts, and each shard permutes what it got. All shuffles of the rows are equally
likely, yet every shard's size is known before a row moves.

The counts are drawn from the top down: the room in the shards is split between two
halves of the partitions, then within each half, until single partitions are left.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.sizing import broadcast_if_small
from quayside.session import materialize

# Rows of a shard that are put in order together.
SLICE_ROWS = 200_000
_LOCAL = (1 << 33) - 1  # the bits of monotonically_increasing_id that count within a partition


def _let(value: Column, then) -> Column:
    """``then(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), then)[0]


def hypergeometric(good: Column, bad: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` balls taken from ``good`` + ``bad`` are good, for a uniform number in [0, 1).

    Weighs the possible counts outwards from the likeliest, each from the one before,
    and takes the one at which the summed weights pass ``uniform`` times their total.
    Counts over twelve standard deviations away are left out; all of them together are
    less likely than the rounding of a double.
    """
    one = F.lit(1.0)

    def counted(urn: Column) -> Column:
        good, bad, draws = urn["good"], urn["bad"], urn["draws"]
        every = F.greatest(good + bad, one)
        likeliest = F.floor((draws + 1) * (good + 1) / (good + bad + 2)).cast("double")
        spread = F.sqrt(draws * (good / every) * (bad / every) * ((every - draws) / F.greatest(every - 1, one)))
        return F.struct(
            good.alias("good"), bad.alias("bad"), draws.alias("draws"),
            F.least(F.greatest(likeliest, draws - bad), draws, good).alias("middle"),
            F.sequence(F.lit(1), F.ceil(12 * spread + 12).cast("int")).alias("steps"),
        )

    def walk(urn: Column, by: int, left: Column) -> Column:
        """Steps away from the middle; ``found`` is where the weights have used up ``left``."""
        good, bad, draws = urn["good"], urn["bad"], urn["draws"]

        def step(state: Column, _: Column) -> Column:
            k = state["at"]
            if by > 0:
                ratio = (good - k) * (draws - k) / ((k + 1) * F.greatest(bad - draws + k + 1, one))
            else:
                ratio = k * (bad - draws + k) / ((good - k + 1) * (draws - k + 1))
            return _let(
                state["weight"] * F.greatest(ratio, F.lit(0.0)),
                lambda weight: F.struct(
                    (k + by).alias("at"),
                    weight.alias("weight"),
                    (state["left"] - weight).alias("left"),
                    F.coalesce(state["found"], F.when(state["left"] < weight, k + by)).alias("found"),
                ),
            )

        none = F.lit(None).cast("double").alias("found")
        return F.aggregate(urn["steps"], F.struct(urn["middle"].alias("at"), one.alias("weight"), left.alias("left"), none), step)

    def drawn(urn: Column) -> Column:
        sums = F.struct((-walk(urn, 1, F.lit(0.0))["left"]).alias("above"), (-walk(urn, -1, F.lit(0.0))["left"]).alias("below"))
        return _let(sums, lambda s: _let(uniform * (1 + s["above"] + s["below"]) - 1, lambda rest: F.when(rest < 0, urn["middle"])
            .when(rest < s["above"], walk(urn, 1, rest)["found"])
            .otherwise(walk(urn, -1, rest - s["above"])["found"])))

    urn = F.struct(*(x.cast("double").alias(n) for x, n in ((good, "good"), (bad, "bad"), (draws, "draws"))))
    return _let(_let(urn, counted), lambda urn: F.coalesce(drawn(urn), urn["middle"])).cast("long")


def _uniform(*of: Column) -> Column:
    return F.call_function("shiftrightunsigned", F.xxhash64(*of), F.lit(11)) / float(1 << 53)


def communication_matrix(sizes: DataFrame, room: list[int], seed: int) -> DataFrame:
    """(block, counts): how many rows each block of ``sizes(block, size)`` sends to each shard.

    ``room`` has the shards' sizes; they add up to the blocks' sizes.
    """
    blocks = sizes.agg(F.array_sort(F.collect_list(F.struct("block", "size"))).alias("blocks"))
    nodes = blocks.where(F.size("blocks") > 0).select("blocks", F.array(*map(F.lit, room)).cast("array<long>").alias("room"))
    size = lambda blocks: F.aggregate(blocks, F.lit(0).cast("long"), lambda total, x: total + x["size"])
    half = F.size("blocks") - F.floor(F.size("blocks") / 2).cast("int")
    begin = F.struct(
        size(F.slice("blocks", 1, half)).alias("draws"),
        size(F.col("blocks")).alias("rest"),
        F.array().cast("array<long>").alias("taken"),
    )

    def draw(state: Column, room: Column) -> Column:
        uniform = _uniform(F.lit(seed), F.size("blocks"), F.col("blocks")[0]["block"], F.size(state["taken"]))
        return _let(
            hypergeometric(room, state["rest"] - room, state["draws"], uniform),
            lambda taken: F.struct(
                (state["draws"] - taken).alias("draws"),
                (state["rest"] - room).alias("rest"),
                F.concat(state["taken"], F.array(taken)).alias("taken"),
            ),
        )

    first = F.struct(F.slice("blocks", 1, half).alias("blocks"), F.col("taken").alias("room"))
    second = F.struct(
        F.slice("blocks", half + 1, F.greatest(F.size("blocks") - half, F.lit(1))).alias("blocks"),
        F.zip_with("room", "taken", lambda a, b: a - b).alias("room"),
    )
    taken = F.aggregate("room", begin, draw)["taken"].alias("taken")
    halves = F.inline(F.filter(F.array(first, second), lambda x: F.size(x["blocks"]) > 0))
    for level in range(max(sizes.count() - 1, 0).bit_length()):
        if level % 8 == 7:
            nodes = nodes.repartition(F.col("blocks")[0]["block"])
        nodes = nodes.select("blocks", "room", taken).select(halves)
    return nodes.select(F.col("blocks")[0]["block"].alias("block"), F.col("room").alias("counts"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, their place in it from 0 without gaps.

    The shards' sizes differ by one row at most; the first ones are the larger. Equal
    rows are dealt like any others. Columns that already have these names are
    replaced. An empty table stays empty.
    """
    permuted = materialize(
        rows.drop("shard", "slot")
        .select(F.struct("*").alias("row"), F.rand(seed).alias("_first"), F.rand(seed + 1).alias("_second"))
        .sortWithinPartitions("_first")
        .withColumn("_block", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL)))
    )
    sizes = materialize(permuted.groupBy(F.col("_block").alias("block")).agg(F.count("*").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    room = [total // shards + (k < total % shards) for k in range(shards)]
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda k: F.aggregate(F.slice("counts", 1, k), F.lit(0).cast("long"), lambda a, b: a + b))
    dealt = broadcast_if_small(communication_matrix(sizes, room, seed).select("block", ends.alias("ends")))

    slices = -(-total // shards // SLICE_ROWS) or 1
    sent = permuted.join(dealt, F.col("_block") == F.col("block")).select(
        "row",
        F.size(F.filter("ends", lambda end: end <= F.col("_at"))).alias("shard"),
        F.floor(F.col("_second") * slices).cast("int").alias("_slice"),
        "_second", "_block", "_at",
    )
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begun = sent.groupBy("shard", "_slice").agg(F.count("*").alias("_rows"))
    begun = begun.select("shard", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_begin"))
    place = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy("_second", "_block", "_at"))
    return (
        sent.withColumn("_place", place)
        .join(broadcast_if_small(begun), ["shard", "_slice"])
        .select("row.*", "shard", (F.col("_begin") + F.col("_place") - 1).alias("slot"))
    )
