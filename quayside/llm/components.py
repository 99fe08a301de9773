"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize


def _oriented(links: DataFrame) -> DataFrame:
    return (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .where("node <> low")
        .distinct()
    )


def _digest(pairs: DataFrame) -> tuple:
    return tuple(
        pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
    )


def component_of(links: DataFrame) -> DataFrame:
    """(node, low) for every node of ``links(a, b)`` that isn't the smallest of its component.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to its smallest neighbour instead. Chains
    shorten by about half each time, and the number of links never grows. Both
    steps take a minimum per node and join it back, so no task holds all the
    neighbours of a node. Links with a null end are ignored.
    """
    pairs = materialize(_oriented(links.dropna(subset=["a", "b"])))
    before, now = None, _digest(pairs)
    while now != before and now[0]:
        both = pairs.union(pairs.select("low", "node"))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        raised = _oriented(
            both.where("low > node").join(least, "node").select(F.col("low").alias("a"), F.col("least").alias("b"))
        )
        least = raised.groupBy("node").agg(F.min("low").alias("least"))
        lowered = raised.join(least, "node").select(
            F.explode(F.array(F.struct("node", "least"), F.struct(F.col("low").alias("node"), "least"))).alias("x")
        )
        pairs = materialize(_oriented(lowered.select(F.col("x.node").alias("a"), F.col("x.least").alias("b"))))
        before, now = now, _digest(pairs)
    return pairs
