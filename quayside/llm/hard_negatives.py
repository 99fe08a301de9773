"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Scores are inner products of whole-numbered vectors. Anchors are dealt into groups, and
each group is joined by a spanning tree of short edges. Along an edge a score changes by
no more than the edge's length times the candidate's, so the scores of a parent bound
those of its children, and only candidates whose bounds overlap what a child looks for
are scored again. The bounds lose nothing; how much work they save depends on how close
the anchors lie.

Two passes over all rows are made. The first finds each anchor's positives, whose scores
set the windows in which the second looks for negatives. Both keep just the first few rows
for each anchor in a task, and the best of these are chosen afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm import vectors as V
from quayside.session import materialize

TILE = 2048
ANCHOR_NUMBERS = 1 << 17
# Scores of vectors up to this length are exact in double precision, as are their bounds to within 1.
MOST_LENGTH = float(1 << 24)
_FOUND = "anchor long, slot int, row long, vec_id long, score long"


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """(anchor, parent, distance) of a minimum spanning tree, parents first; the root's parent is -1."""
    squares = np.einsum("ij,ij->i", anchors, anchors)
    nearest, parent = np.full(len(anchors), np.inf), np.full(len(anchors), -1)
    waiting, tree, new = np.ones(len(anchors), bool), [], 0
    for _ in range(len(anchors)):
        waiting[new] = False
        edge = anchors[new] - anchors[parent[new]] if parent[new] >= 0 else np.zeros(1)
        tree.append((new, int(parent[new]), float(np.sqrt(edge @ edge))))
        distances = squares + squares[new] - 2 * (anchors @ anchors[new])
        closer = waiting & (distances < nearest)
        nearest[closer], parent[closer] = distances[closer], new
        new = int(np.where(waiting, nearest, np.inf).argmin())
    return tree


@dataclass
class Best:
    """The first rows of one anchor for one window of scores: the highest, then the smallest id."""

    low: float
    high: float
    most: int
    scores: np.ndarray
    ids: np.ndarray
    rows: np.ndarray

    def least(self) -> float:
        """The least score that can still enter."""
        return self.low if len(self.scores) < self.most else max(self.low, self.scores[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        inside = (scores >= self.least()) & (scores <= self.high)
        if not inside.any():
            return
        new = [np.concatenate(pair) for pair in zip((self.scores, self.ids, self.rows), (scores[inside], ids[inside], rows[inside]))]
        first = np.lexsort((new[2], new[1], -new[0]))[: self.most]
        self.scores, self.ids, self.rows = (values[first] for values in new)


def best_in_windows(anchors: pa.Table, candidates: pa.Table, same_label: bool, most: int, tile: int = TILE) -> pa.Table:
    """For each window of each anchor, its first ``most`` candidates with the anchor's label, or with another.

    ``anchors`` holds ``row, label, vector`` and the windows' limits as lists ``low`` and ``high``.
    """
    found = []
    if anchors.num_rows and candidates.num_rows:
        points, others = V.same_width(V.matrix(anchors["vector"]), V.matrix(candidates["vector"]))
        own_rows, labels = anchors["row"].to_numpy(), anchors["label"].to_numpy()
        rows, ids, other_labels = (candidates[c].to_numpy() for c in ("row", "vec_id", "label"))
        nothing = np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)
        windows = [
            [Best(low, high, most, *nothing) for low, high in zip(*limits, strict=True)]
            for limits in zip(anchors["low"].to_pylist(), anchors["high"].to_pylist(), strict=True)
        ]
        lengths = np.sqrt(np.einsum("ij,ij->i", others, others))
        tree = spanning_tree(points)
        for begin in range(0, len(rows), tile):
            part = slice(begin, begin + tile)
            at = (others[part], lengths[part], ids[part], rows[part], other_labels[part])
            _add_tile(points, own_rows, labels, windows, tree, at, same_label)
        for row, slots in zip(own_rows.tolist(), windows, strict=True):
            found += [(row, slot, best) for slot, best in enumerate(slots) if len(best.ids)]
    sizes = [len(best.ids) for _, _, best in found]
    joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
    columns = [
        np.repeat(np.array([row for row, _, _ in found], np.int64), sizes),
        np.repeat(np.array([slot for _, slot, _ in found], np.int32), sizes),
        joined([best.rows for _, _, best in found], np.int64),
        joined([best.ids for _, _, best in found], np.int64),
        joined([best.scores for _, _, best in found], np.int64),
    ]
    return pa.table(columns, ["anchor", "slot", "row", "vec_id", "score"])


def _add_tile(points, own_rows, labels, windows, tree, at, same_label: bool) -> None:
    """Score a tile of candidates against all anchors, from the root of their tree outwards."""
    vectors, lengths, ids, rows, other_labels = at
    low, high = np.empty((len(points), len(rows))), np.empty((len(points), len(rows)))
    for anchor, parent, distance in tree:
        slots = windows[anchor]
        if parent < 0:
            low[anchor] = high[anchor] = vectors @ points[anchor]
        else:
            reach = distance * lengths + 1
            np.subtract(low[parent], reach, out=low[anchor])
            np.add(high[parent], reach, out=high[anchor])
        if not slots:
            continue
        least, most = min(best.least() for best in slots), max(best.high for best in slots)
        wanted = (other_labels == labels[anchor]) == same_label
        wanted &= (rows != own_rows[anchor]) & (high[anchor] >= least) & (low[anchor] <= most)
        wanted = np.flatnonzero(wanted)
        if not len(wanted):
            continue
        scores = (vectors @ points[anchor])[wanted] if 2 * len(wanted) > len(rows) else vectors[wanted] @ points[anchor]
        low[anchor, wanted] = high[anchor, wanted] = scores
        for best in slots:
            best.add(scores, ids[wanted], rows[wanted])


def _search(anchors: DataFrame, candidates: DataFrame, same_label: bool, most: int, groups: tuple[int, int]) -> DataFrame:
    """The first ``most`` rows for each window over all candidates, numbered from 1 by ``rank``."""
    anchor_groups, candidate_groups = groups
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = anchors.withColumn("part", V.dealt("row", anchor_groups)).withColumn("group", every(candidate_groups))
    # Both sides come from one table, so the columns of one are named anew.
    right = candidates.toDF(*candidates.columns).withColumn("group", V.dealt("row", candidate_groups)).withColumn("part", every(anchor_groups))
    found = (
        left.groupBy("part", "group")
        .cogroup(right.groupBy("part", "group"))
        .applyInArrow(lambda a, b: best_in_windows(a, b, same_label, most), _FOUND)
    )
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: float = 256,
    groups: tuple[int, int] | None = None,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``rows``.

    ``is_anchor`` is a condition on the columns of ``rows(vec_id, embedding, label)``. Each
    component x becomes the whole number floor(``scale`` * x), and a score is the inner
    product of two such vectors. An anchor's positives are the ``positives`` other rows of
    its label with the highest scores. For each of them come the first ``negatives`` rows
    of other labels whose score is ``least_percent`` to ``most_percent`` of the positive's.
    Higher scores come first, then smaller ids; ``rank`` starts at 1.

    Rows without an id, a label or a vector take no part, nor do vectors that hold a null
    or a number that isn't finite, or that are then longer than 2**24, whose scores would not be
    exact. Rows that share a vec_id are different rows. Shorter vectors count as if filled up
    with zeros. Anchors without a positive, or without a row in its window, return nothing.
    ``groups`` sets how many groups anchors and rows are dealt into.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    known = (
        rows.where(is_anchor.isNotNull() & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
        .select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("long"),
            F.col("embedding").cast("array<double>").alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        .where(V.is_complete("vector"))
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
        .where(length <= MOST_LENGTH**2)
        .withColumn("row", F.monotonically_increasing_id())
    )
    known = materialize(known)
    candidates, anchors = known.drop("is_anchor"), known.where("is_anchor").drop("is_anchor")
    if groups is None:
        groups = V.group_count(anchors, "vector", ANCHOR_NUMBERS, least=1), V.group_count(candidates, "vector")
    any_score = F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high")
    near = materialize(_search(anchors.select("row", "label", "vector", *any_score), candidates, True, positives, groups))
    # Few rows for each anchor; their order gives the slots of the windows.
    chosen = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    # A negative's score is a whole number, so the limits are rounded up and down to one.
    whole = lambda hundredths: (hundredths - F.pmod(hundredths, F.lit(100))) / 100
    searched = anchors.join(chosen, anchors.row == chosen.anchor).select(
        "row",
        "label",
        "vector",
        F.transform("positives.score", lambda score: -whole(-score * least_percent)).alias("low"),
        F.transform("positives.score", lambda score: whole(score * most_percent)).alias("high"),
    )
    far = _search(searched, candidates, False, negatives, groups)
    positive = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return (
        far.join(positive, ["anchor", "slot"])
        .join(names, "anchor")
        .select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )
