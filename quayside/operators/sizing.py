"""Size-checked broadcasting.

A side is broadcast only after counting it: the count is the proof that it
fits. Beyond the bound the DataFrame is returned unhinted and Spark plans a
shuffle join (with AQE splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

# Rows of a per-object or per-request table that may be broadcast. Such rows
# are a key of at most a few hundred bytes plus a handful of numbers.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialize ``df`` once and hint a broadcast when it has ``max_rows`` or fewer.

    The result is checkpointed to the session's checkpoint folder, so the count
    and the join read the same rows and a lost executor does not recompute
    the upstream plan.
    """
    df = materialize(df)
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df



def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its input gives fewer splits than cores.

    A large input already arrives in many splits and is returned unchanged.
    A small file with few row groups would otherwise leave its parsing, and
    every stage planned on top of the parsed rows, to one or two tasks.
    Filters applied later are still pushed to the scan, below the repartition.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
