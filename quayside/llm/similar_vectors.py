"""Near duplicates among vectors: all pairs whose cosine reaches a threshold.

Vectors are dealt into groups, and each pair of groups is compared in one task, tile
by tile. Unit vectors are first rounded to 8-bit numbers with a scale of their own. The
length of what rounding took off bounds how far a product of rounded vectors can be
from the true cosine, so most pairs are ruled out by the products of the rounded ones,
and only rows and columns of a tile that hold a possible link are multiplied again in
double precision. The bounds lose no link.

A task returns a row per linked vector, with the number of its links and one vector
that it is connected with. So a group of copies costs no more than other vectors do.
Every pair of vectors is looked at once, so the work grows with the square of their
number; it is split evenly, whatever the vectors are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import vectors as V
from quayside.llm.components import component_of
from quayside.session import materialize

# Rows and columns of a tile, whose products then fit a processor's cache.
TILE = 1024
# More than single precision can be off in the sum of a tile's bounds.
SLACK = 1e-5


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; they are divided by their largest component first, against overflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, initial=0, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


class Rounded:
    """Unit vectors as 8-bit numbers, with the scale, length and rounding error of each."""

    def __init__(self, units: np.ndarray):
        self.scale = np.abs(units).max(axis=1, initial=0) / 127
        self.numbers = np.rint(units / self.scale[:, None]).astype(np.int8)
        near = self.numbers * self.scale[:, None]
        self.length = np.sqrt(np.einsum("ij,ij->i", near, near))
        self.error = np.sqrt(np.einsum("ij,ij->i", units - near, units - near))

    def __getitem__(self, rows: slice) -> Rounded:
        part = object.__new__(Rounded)
        part.__dict__ = {name: values[rows] for name, values in self.__dict__.items()}
        return part


def possible_links(a: Rounded, b: Rounded, threshold: float) -> np.ndarray:
    """Which pairs of rows can have a cosine of ``threshold`` or more.

    With x = x' + dx and y = y' + dy, where x' and y' are the rounded vectors, the cosine is
    at most x'y' + |x'||dy| + |dx||y'| + |dx||dy|.
    """
    # Sums of products of 8-bit numbers are exact in single precision up to 1,040 of them;
    # beyond that, SLACK covers the rounding.
    products = a.numbers.astype(np.float32) @ b.numbers.astype(np.float32).T
    # The least product of whole numbers that a row needs with the most favourable column.
    spare = a.length * b.error.max() + a.error * (b.length.max() + b.error.max())
    least = (threshold - spare - SLACK) / (a.scale * b.scale.max())
    found = products >= least[:, None].astype(np.float32) * np.float32(1 - 1e-6)
    i, j = np.nonzero(found)
    bound = products[i, j] * a.scale[i] * b.scale[j]
    bound += a.length[i] * b.error[j] + a.error[i] * (b.length[j] + b.error[j])
    found[i, j] = bound >= threshold - SLACK
    return found


def _connected(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a table of links, the number of a row that it is connected with."""
    rows = np.arange(len(linked))
    while True:
        columns = np.where(linked, rows[:, None], len(rows)).min(axis=0)
        further = np.minimum(rows, np.where(linked, columns[None, :], len(rows)).min(axis=1))
        if (further == rows).all():
            return rows, columns
        rows = further


def links_between(left: pa.Table, right: pa.Table, threshold: float, tile: int = TILE) -> pa.Table:
    """Links between two groups of vectors, or within one if both hold the same rows.

    Returns a row for each linked vector of each tile: its number of links there, and
    a vector that these links connect it with.
    """
    found = [[np.zeros(0, np.int64)] * 3]
    if left.num_rows and right.num_rows:
        same = left["group"][0] == right["group"][0]
        ids, others = left["row"].to_numpy(), right["row"].to_numpy()
        units, other_units = V.same_width(unit_rows(V.matrix(left["vector"])), unit_rows(V.matrix(right["vector"])))
        rounded, other_rounded = Rounded(units), Rounded(other_units)
        for i in range(0, len(ids), tile):
            for j in range(0, len(others), tile):
                possible = possible_links(rounded[i : i + tile], other_rounded[j : j + tile], threshold)
                a, b = i + np.flatnonzero(possible.any(axis=1)), j + np.flatnonzero(possible.any(axis=0))
                if not len(a):
                    continue
                linked = units[a] @ other_units[b].T >= threshold
                if same:  # each pair once
                    linked &= ids[a][:, None] < others[b][None, :]
                    # Rows of the group stand in any order, so both halves of the table count.
                rows, columns = _connected(linked)
                for members, sums, roots in ((ids[a], linked.sum(axis=1), rows), (others[b], linked.sum(axis=0), columns)):
                    some = sums > 0
                    found.append([members[some], sums[some], ids[a][roots[some]]])
    return pa.table([np.concatenate(part) for part in zip(*found, strict=True)], ["row", "links", "other"])


def near_duplicates(rows: DataFrame, threshold: float = 0.9, group_numbers: int = V.GROUP_NUMBERS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``rows(vec_id, embedding)``.

    Two vectors are linked if their cosine, in double precision, is ``threshold`` or
    more. ``component_id`` is the smallest vec_id that a row reaches over links, its own
    included, and ``kept`` marks that row. Vectors that are null, empty, zero or hold a
    null or a number that isn't finite have no links. Of vectors of different lengths the
    shorter one counts as if filled up with zeros. Rows that share a vec_id are different
    vectors; a null vec_id counts for the smallest only where a group has no other.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a cosine above 0")
    known = materialize(rows.select("vec_id", F.col("embedding").alias("vector")).withColumn("row", F.monotonically_increasing_id()))
    usable = known.where(V.is_complete("vector") & F.exists("vector", lambda x: x != 0)).select("row", "vector")
    groups = V.group_count(usable, "vector", group_numbers)
    usable = usable.withColumn("group", V.dealt("row", groups))
    # Each pair of groups is one cell, which holds the rows of the lower group on its left.
    left = usable.withColumn("high", F.explode(F.sequence("group", F.lit(groups - 1)))).withColumn("low", F.col("group"))
    right = usable.withColumn("low", F.explode(F.sequence(F.lit(0), "group"))).withColumn("high", F.col("group"))
    found = materialize(
        left.groupBy("low", "high")
        .cogroup(right.groupBy("low", "high"))
        .applyInArrow(lambda a, b: links_between(a, b, threshold), "row long, links long, other long")
    )
    roots = component_of(found.select(F.col("row").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("row").agg(F.sum("links").alias("links"))
    whole = (
        known.select("vec_id", "row")
        .join(counts, "row", "left")
        .join(roots.withColumnRenamed("node", "row"), "row", "left")
        .withColumn("root", F.coalesce("low", "row"))
    )
    smallest = whole.where("links IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    return whole.join(smallest, "root", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("smallest", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("smallest", "vec_id")).alias("kept"),
    )
