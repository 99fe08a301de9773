"""Dense positions and running totals over a global order, without a single task.

:func:`positions` numbers rows by a whole-numbered column. It cuts the column's range at
fixed values, so that any job puts a row into the same part: one counts the rows of each
part, and the next numbers them within it. Nothing is stored.

:func:`dense_index` and :func:`running_total` take any order. ``row_number()`` over an unpartitioned window would pull every row into one
task. Instead rows are range-partitioned on the order and sorted inside each
partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (whose low 33 bits count rows within the
partition), the per-partition counts are summed into offsets (one row per
partition, so the broadcast is bounded by the partition count), and the
offset is added back.

The range-partitioned rows are checkpointed before they are counted: two
separately planned range exchanges would each sample their own bounds, and
counts taken from one would not fit the rows of the other. The checkpoint
also means a lost executor never changes which partition a row is in.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import materialize

_LOCAL_BITS = (1 << 33) - 1
_PART = "_dense_part"
_POS = "_dense_pos"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, order: list[Column | str], num_partitions: int | None) -> DataFrame:
    n = _partitions(df, num_partitions)
    return materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
    )


def positions(
    df: DataFrame, order: str, name: str, within: tuple[str, ...] = (), num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the row's place, from 0, in the order of the whole numbers in ``order``.

    Rows are numbered separately for each combination of the columns ``within``. Rows
    with the same number get distinct places in an arbitrary order. The column
    ``order`` is read twice more than the others, to cut its range and to count the
    parts; a group that holds most rows is cut as finely as all rows are.
    """
    n = _partitions(df, num_partitions)
    shares = [k / n for k in range(1, n)] or [0.5]
    cuts = df.agg(F.percentile_approx(order, shares, 100 * n)).first()[0] or [0]
    limits = [-math.inf, *sorted({float(cut) for cut in cuts}), math.inf]
    cut = Bucketizer(splits=limits, inputCol=order, outputCol=_PART, handleInvalid="keep").transform(df)
    parts = [*within, _PART]
    counts = cut.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*within).orderBy(_PART)
    counts = counts.select(*parts, (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(*parts).orderBy(order)) - 1
    # Without groups there is a row for each part; else Spark decides by size how to join.
    return (
        cut.withColumn(_POS, place)
        .join(counts if within else F.broadcast(counts), parts)
        .withColumn(name, F.col("_offset") + F.col(_POS))
        .drop(_PART, _POS, "_offset")
    )


def dense_index(
    df: DataFrame,
    order: list[Column | str],
    name: str,
    start: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: ``start`` + the row's 0-based position in ``order`` (64-bit).

    Positions are dense and follow ``order`` across all partitions. Rows that
    tie on ``order`` get distinct positions in an arbitrary order, so give an
    order that is unique, or accept that identical rows are interchangeable.
    """
    ranged = _ranged(df, order, num_partitions)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART)) - F.col("_n")).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start).cast("long")
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, start_col + F.col("_offset") + F.col(_POS))
        .drop(_PART, _POS, "_offset")
    )


def running_total(
    df: DataFrame,
    order: list[Column | str],
    weight: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows strictly before this one in ``order``.

    For tables much smaller than the data they describe (one row per object
    or per request); the local sums use a window per range partition.
    """
    ranged = _ranged(df, order, num_partitions)
    local = ranged.withColumn(
        "_local",
        F.coalesce(
            F.sum(weight).over(
                Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    totals = ranged.groupBy(_PART).agg(F.sum(weight).alias("_w"))
    offsets = totals.select(
        _PART, F.coalesce(F.sum("_w").over(Window.orderBy(_PART)) - F.col("_w"), F.lit(0)).alias("_offset")
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop(_PART, _POS, "_offset", "_local")
    )


def next_key(table: DataFrame, key: str = "record_id") -> int:
    """Largest ``key`` of ``table`` plus one (1 for an empty table)."""
    top = table.agg(F.max(key).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


class KeyRangeExceeded(OverflowError):
    pass


def check_key_range(first: int, count: int, limit: int = (1 << 63) - 1) -> None:
    """Refuse a load whose keys would pass ``limit`` (64-bit by default)."""
    if count and first + count - 1 > limit:
        raise KeyRangeExceeded(f"keys {first}..{first + count - 1} pass {limit}")
