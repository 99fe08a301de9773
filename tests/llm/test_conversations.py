"""Repairs of conversations, compared with all ways to edit them."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.conversations import cheapest_edits, cheapest_repairs, judged

SCHEMA = "conv_id long, turn long, role string, text string, step string, place int"


def letter(initial, fault):
    return {"": "abcd", "truncated": "efgh", "lost": "ijkl"}[fault]["sua-".index(initial)]


def plain_edits(turns):
    """(cost, edits) of the best way to every possible series of roles, with up to two insertions at each place."""
    inserted = [(extra, 3 * len(extra), "I" * len(extra)) for extra in ("", "u", "a", "ua", "au")]
    best = {"": (0, "")}

    def grown(options):
        found = {}
        for (roles, (cost, edits)), (new, more, initials) in itertools.product(best.items(), options):
            if re.fullmatch("s?(ua)*u?", roles + new):
                found[roles + new] = min(found.get(roles + new, (10**9, "")), (cost + more, edits + initials))
        return found

    for initial, fault in turns:
        best = grown(inserted)
        late = 3 * (fault == "truncated")
        kept = [(initial, late, "K"), ("u", 3 + late, "R"), ("a", 3 + late, "R")]
        best = grown([("", 4, "D"), *(kept if fault != "lost" else [])])
    best = grown(inserted)
    return min(found for roles, found in best.items() if re.fullmatch("(s?(ua)+)?", roles))


def cost_of(edits, turns):
    at, total = 0, 0
    for edit in edits:
        total += {"D": 4, "I": 3, "K": 0, "R": 3}[edit]
        if edit != "I":
            total += 3 * (edit != "D" and turns[at][1] == "truncated")
            at += 1
    return total


@pytest.mark.parametrize("piece", [1, 3, 64])
def test_edits_are_the_cheapest_and_first(piece):
    chance = random.Random(piece)
    for _ in range(400):
        turns = [(chance.choice("ssuuuaaa-"), chance.choice(["", "", "truncated", "lost"])) for _ in range(chance.randrange(9))]
        edits = list(cheapest_edits("".join(letter(*turn) for turn in turns), piece))
        audit = "".join(edit for edit, _ in edits)
        assert (cost_of(audit, turns), audit) == plain_edits(turns)


def test_long_conversations_take_time_in_proportion():
    chance = random.Random(5)
    turns = "".join(chance.choice("abcdefghijkl") for _ in range(20000))
    assert sum(edit != "I" for edit, _ in cheapest_edits(turns)) == 20000


def turns_of(spark, rows):
    # made-up turns for the test; the last two columns clash with names used within
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "user", "Hm?"), (1, 2, "assistant", "Yes"),
        (2, 0, "system", " "), (2, 1, "user", "Hi."), (2, 1, "user", "Hi."),
        (None, None, None, "Well!"), (None, 3, "assistant", None),
    ]
    found = cheapest_repairs(judged(turns_of(spark, rows))).orderBy("conv_id", "step").collect()
    said = {}
    for r in found:
        said.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"], r["cost"]))
    assert said == {
        1: [("K", "user", "Hi.", 0), ("I", "assistant", "", 3), ("K", "user", "Hm?", 0), ("K", "assistant", "Yes", 3)],
        2: [("D", None, None, 4), ("K", "user", "Hi.", 0), ("D", None, None, 4), ("I", "assistant", "", 3)],
        None: [("D", None, None, 4), ("D", None, None, 4)],
    }


def test_summaries(spark):
    long = "word " * 300_000
    rows = [
        (1, 0, "user", "Hi."), (1, 4, "assistant", f"{long}. "), (1, 9, "user", "Hi.\n"), (1, None, "user", "Hi."),
        (2, 5, "user", "Hi."), (2, 6, "assistant", "Yes!"),
    ]
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "conv_id long")
    found = {r["conv_id"]: r for r in queries.conversation_repairs(turns_of(spark, rows), ids).collect()}
    assert set(found) == {1, 2, 3, None}
    assert (found[1]["gaps"], found[1]["blank"], found[1]["duplicate"], found[1]["truncated"], found[1]["illegal"]) == (7, 0, 1, 1, 1)
    nothing = spark.sql("SELECT sha2('', 256)").first()[0]
    for missing in (3, None):
        assert tuple(found[missing])[1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert (found[2]["cost"], found[2]["audit"]) == (0, "KK")
    assert found[2]["repaired_sha256"] == spark.sql("SELECT sha2('user:Hi.\nassistant:Yes!', 256)").first()[0]


def test_no_turns(spark):
    assert judged(turns_of(spark, [])).count() == 0
    assert queries.conversation_repairs(turns_of(spark, []), turns_of(spark, []).select("conv_id")).collect() == []


def test_a_turn_said_very_often(spark):
    rows = [(7, k, "user", "Again?") for k in range(3000)]
    found = queries.conversation_repairs(turns_of(spark, rows), turns_of(spark, rows).select(F.col("conv_id"))).first()
    assert (found["duplicate"], found["illegal"], found["cost"]) == (2999, 2999, 2999 * 4 + 3)
