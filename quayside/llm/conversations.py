"""Conversations with faulty turns, and the cheapest edits that make them whole.

A whole conversation has an optional system turn and then user and assistant turns in
turn, ending with the assistant; or it has no turns. Turns can be kept, given the other
role, deleted, or inserted without a text. Blank and repeated turns must go. Edits of a
conversation are paths through a lattice whose points are a place between two turns and
the role that came last, and whose edges are edits with whole-numbered costs.

The cheapest path is found by auction: a path grows from its start along the edge that
its last point finds cheapest, by the price of the point behind it. Where no edge is as
cheap as the last point's own price, that price is raised and the path steps back. Prices
never pass the true costs, so once the path arrives they are the costs of its points, and
an edge lies on a cheapest path exactly if it accounts for the whole fall in price. Of
several cheapest paths, the one whose edits' initials come first in the alphabet is taken.

Turns are put in order, judged and joined with their edits by Spark; a task gathers one
letter for each turn of a conversation, and never its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators import keys

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

SPACE = " \t\n\x0b\x0c\r"
FAULTS = ["blank", "duplicate", "truncated"]
# A turn as one letter: the initial of its role, by its fault (none, truncated, to be deleted).
INITIALS = "sua-"
_LETTERS = {"sound": "abcd", "truncated": "efgh", "lost": "ijkl"}
_MEANING = {letter: (INITIALS[k], state) for state, letters in _LETTERS.items() for k, letter in enumerate(letters)}

# What came last: nothing, a system, a user or an assistant turn. The role that must follow is
# the user's, or after a user the assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWING = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_KEPT = {("s", _START): _SYSTEM, ("a", _USER): _ASSISTANT} | {("u", last): _USER for last in (_START, _SYSTEM, _ASSISTANT)}
# Inserted turns that complete a conversation, by what came last.
_MISSING = (0, 2, 1, 0)

# Turns that are searched at once; longer conversations are solved piece by piece from their end.
PIECE = 16


def _edges(letter: str) -> list[list[tuple[str, int, int, int]]]:
    """For each role that came last: (initial, cost, turns passed, role that comes last afterwards)."""
    initial, state = _MEANING[letter]
    extra = TRUNCATED_COST if state == "truncated" else 0
    edges = []
    for last, following in enumerate(_FOLLOWING):
        here = [(DELETE, COSTS[DELETE], 1, last), (INSERT, COSTS[INSERT], 0, following)]
        if state != "lost":
            if (initial, last) in _KEPT:
                here.append((KEEP, COSTS[KEEP] + extra, 1, _KEPT[initial, last]))
            here.append((REROLE, COSTS[REROLE] + extra, 1, following))
        edges.append(here)
    return edges


_EDGES = {letter: _edges(letter) for letter in _MEANING}
_LEAST = {letter: min(cost for edges in by_last for _, cost, passed, _ in edges if passed) for letter, by_last in _EDGES.items()}


class Piece:
    """The lattice of consecutive turns, given the costs of what follows them."""

    def __init__(self, turns: str, costs_after: list[int]):
        self.turns = turns
        # A point's number is four times its place, plus what came last. No edit passes a
        # turn below its least cost, so these prices are too low for no edge.
        prices, least = [], min(costs_after)
        for letter in reversed(turns):
            least += _LEAST[letter]
            prices.append([least] * 4)
        self.price = [price for four in reversed(prices) for price in four] + list(costs_after)
        self.settled = bytearray(4 * len(turns)) + b"\1\1\1\1"

    def edges(self, point: int) -> Iterator[tuple[str, int, int]]:
        """(initial, cost, point behind it), in the alphabet's order."""
        place, last = divmod(point, 4)
        return ((initial, cost, 4 * (place + passed) + then) for initial, cost, passed, then in _EDGES[self.turns[place]][last])

    def cost(self, point: int) -> int:
        """The cost of the cheapest path from ``point``, found by auction."""
        price, path = self.price, [point]
        while not self.settled[path[-1]]:
            end = path[-1]
            offer, behind = min((cost + price[behind], behind) for _, cost, behind in self.edges(end))
            if offer > price[end]:
                price[end] = offer
                if len(path) > 1:
                    path.pop()
            else:
                path.append(behind)
        for passed in path:
            self.settled[passed] = 1
        return price[point]

    def cheapest(self, last: int) -> tuple[list[tuple[str, int]], int]:
        """The edits (initial, role that comes last afterwards) from the first turn on, and what came last."""
        point, edits = last, []
        while point < 4 * len(self.turns):
            cost = self.cost(point)
            # A point behind an edge may still be priced too low, so it is settled first.
            initial, point = next((i, behind) for i, c, behind in self.edges(point) if c + self.price[behind] == cost == c + self.cost(behind))
            edits.append((initial, point % 4))
        return edits, point % 4


def cheapest_edits(turns: str, piece: int = PIECE) -> Iterator[tuple[str, int]]:
    """Initials of the cheapest edits of ``turns``, a letter each, with the role that then comes last."""
    costs = [COSTS[INSERT] * missing for missing in _MISSING]
    begins, after = range(0, len(turns), piece), []
    for begin in reversed(begins):
        after.append(costs)
        part = Piece(turns[begin : begin + piece], costs)
        costs = [part.cost(last) for last in range(4)]
    last = _START
    for begin in begins:
        edits, last = Piece(turns[begin : begin + piece], after.pop()).cheapest(last)
        yield from edits
    for _ in range(_MISSING[last]):
        last = _FOLLOWING[last]
        yield INSERT, last


def _initial(role: Column) -> Column:
    return F.when(role.rlike("^[sua]"), F.substring(role, 1, 1)).otherwise(INITIALS[-1])


def judged(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` in order, each with its first fault.

    Turns are ordered by ``turn``, nulls first, then by role and text, and numbered by
    ``place`` over all conversations. Null roles and texts count as empty. ``fault`` is
    ``blank`` without anything but white space, ``duplicate`` if an earlier turn of the
    conversation has the same role and text, ``truncated`` if the last character that isn't
    white space ends no sentence, or null.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    placed = keys.dense_index(filled, ["conv_id", "turn", "role", "text"], "place")
    # Only first places are looked up, so no task meets all copies of a turn.
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256).alias("said")).agg(F.min("place").alias("place"))
    rows = placed.join(first.select("place", F.lit(True).alias("is_first")), "place", "left")
    words = F.rtrim("text", F.lit(SPACE))
    return rows.withColumn(
        "fault",
        F.when(words == "", "blank")
        .when(F.isnull("is_first"), "duplicate")
        .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"),
    ).drop("is_first")


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations, of which each row holds the first place and the letters."""
    for batch in batches:
        for begin, letters in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            text, place, steps = "".join(letters), begin, []
            for initial, last in cheapest_edits(text):
                truncated = initial in (KEEP, REROLE) and _MEANING[text[place - begin]][1] == "truncated"
                cost = COSTS[initial] + TRUNCATED_COST * truncated
                steps.append((initial, cost, None if initial == INSERT else place, _ROLE[last] if initial in (INSERT, REROLE) else None))
                place += initial != INSERT
            columns = [pa.array(values, kind) for values, kind in zip(zip(*steps), (pa.string(), pa.int64(), pa.int64(), pa.string()))]
            numbers = pa.array(range(len(steps)), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([begin] * len(steps), pa.int64()), numbers, *columns], ["begin", "step", "edit", "cost", "place", "new_role"])


def cheapest_repairs(rows: DataFrame) -> DataFrame:
    """(conv_id, step, edit, cost, role, text): the edits of each conversation of :func:`judged` turns.

    ``edit`` is the initial of delete, insert, keep or rerole. The rows that aren't
    deleted, in the order of ``step``, are the repaired conversation; a deleted turn has
    neither role nor text.
    """
    state = F.when(F.col("fault").isin("blank", "duplicate"), "lost").when(F.isnull("fault"), "sound").otherwise("truncated")
    letters = F.create_map(*(F.lit(x) for pair in _LETTERS.items() for x in pair))
    letter = F.substring(letters[state], F.instr(F.lit(INITIALS), _initial(F.col("role"))), F.lit(1))
    # Letters are joined piece by piece first, so a long conversation is a short list of strings.
    pieces = rows.groupBy("conv_id", F.floor(F.col("place") / 4096).alias("piece")).agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))).alias("turns")
    )
    whole = (
        pieces.select("conv_id", F.struct("place", F.array_join("turns.letter", "").alias("letters")).alias("piece"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
        .select("conv_id", F.col("pieces")[0]["place"].alias("begin"), F.col("pieces.letters").alias("letters"))
    )
    # Letters take few bytes but much work, so they are dealt to as many tasks as a shuffle has.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edits = whole.select("begin", "letters").repartition(tasks).mapInArrow(_planned, "begin long, step long, edit string, cost long, place long, new_role string")
    # An inserted turn has no place; it takes its conversation from the first one.
    said = rows.select(F.col("place").alias("said_at"), "role", "text")
    named = rows.select(F.col("place").alias("begin"), "conv_id")
    kept = F.col("edit") != DELETE
    return (
        edits.join(named, "begin")
        .join(said, F.col("place") == F.col("said_at"), "left")
        .select(
            "conv_id", "step", "edit", "cost",
            F.when(kept, F.coalesce("new_role", "role")).alias("role"),
            F.when(kept, F.coalesce("text", F.lit(""))).alias("text"),
        )
    )


def fault_counts(rows: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal) of the conversations of :func:`judged` turns.

    ``gaps`` counts the numbers missing between the smallest and the largest turn, and
    ``illegal`` the turns that can't follow the one before them.
    """
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS)
    )
    # Each turn is filed under its own place and the next, where it meets its follower.
    own, nobody = _initial(F.col("role")), F.lit(None).cast("string")
    sides = F.array(
        F.struct(F.col("place").alias("at"), nobody.alias("before"), own.alias("after")),
        F.struct((F.col("place") + 1).alias("at"), own.alias("before"), nobody.alias("after")),
    )
    pairs = rows.select("conv_id", F.inline(sides)).groupBy("conv_id", "at").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    illegal = pairs.groupBy("conv_id").agg(F.count_if(~F.concat("before", "after").isin("su", "ua", "au")).alias("illegal"))
    return counts.join(illegal.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
