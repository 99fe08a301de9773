"""Both readers on hand-written lines (including malformed ones), and a property test
against the plain-Python rules."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.sources import landing
from tests import csv_rules as rules

HEADER = "anzsic06,Area,year,geo_count,ec_count"

# Made-up lines, many deliberately malformed. Each case: data line, lenient row,
# strict row or the strict refusal.
CASES = [
    ("A,A100100,2024,96,130", ["A", "A100100", 2024, 96, 130], ["A", "A100100", 2024, 96, 130]),
    ("A,,2024,1,2", ["A", None, 2024, 1, 2], ["A", None, 2024, 1, 2]),
    ('A,"",2024,1,2', ["A", None, 2024, 1, 2], ["A", "", 2024, 1, 2]),
    ("A,R1,,1,2", ["A", "R1", None, 1, 2], ["A", "R1", None, 1, 2]),
    ('A,R1,"",1,2', ["A", "R1", None, 1, 2], "bad_integer"),
    ("A,R1,20x4,1,2", ["A", "R1", None, 1, 2], "bad_integer"),
    ("A,R1, 2024 ,1,2", ["A", "R1", None, 1, 2], ["A", "R1", 2024, 1, 2]),
    ("A,R1,2024.0,1,2", ["A", "R1", None, 1, 2], "bad_integer"),
    ("A,R1,2024,2147483648,2", ["A", "R1", 2024, None, 2], "bad_integer"),
    ("A,R1,+02024,-1,0", ["A", "R1", 2024, -1, 0], ["A", "R1", 2024, -1, 0]),
    ("A,R1,2024", ["A", "R1", 2024, None, None], "field_count"),
    ("A,R1,2024,1,2,9", ["A", "R1", 2024, 1, 2], "field_count"),
    ("A,R1,2024,1,", ["A", "R1", 2024, 1, None], ["A", "R1", 2024, 1, None]),
    ("A,R1,2024,1,2,", ["A", "R1", 2024, 1, 2], "field_count"),
    ('A,"R,1",2024,1,2', ["A", "R,1", 2024, 1, 2], ["A", "R,1", 2024, 1, 2]),
    ('A,"R""1",2024,1,2', ["A", '"R""1"', 2024, 1, 2], ["A", 'R"1', 2024, 1, 2]),
    ("A, R1 ,2024,1,2", ["A", " R1 ", 2024, 1, 2], ["A", " R1 ", 2024, 1, 2]),
    ("A,NULL,2024,1,2", ["A", "NULL", 2024, 1, 2], ["A", "NULL", 2024, 1, 2]),
    ("A,R1,2024,1,2\r", ["A", "R1", 2024, 1, 2], ["A", "R1", 2024, 1, 2]),
    ("A;R1;2024;1;2", ["A;R1;2024;1;2", None, None, None, None], "field_count"),
    ("A,R1, 2024,1,2", ["A", "R1", None, 1, 2], "bad_integer"),
]


def _frame(spark, lines):
    rows = [("k", 0, HEADER)] + [("k", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "object_key string, line_no long, line string")


def test_readers_on_edge_cases(spark):
    df = _frame(spark, [c[0] for c in CASES])
    lenient = {r["line_no"]: list(r)[1:] for r in landing.lenient_rows(landing.data_lines(df), keep=["line_no"]).collect()}
    strict = {
        r["line_no"]: r
        for r in landing.strict_rows(landing.data_lines(df), keep=["line_no"], code_limit=100).collect()
    }
    for i, (line, want_lenient, want_strict) in enumerate(CASES, start=1):
        assert lenient[i] == want_lenient, line
        got = strict[i]
        if isinstance(want_strict, str):
            assert got["refusal"] == want_strict, line
        else:
            assert got["refusal"] is None, line
            assert list(got)[1:6] == want_strict, line


def test_blank_lines_have_no_lenient_row_and_fail_strictly(spark):
    df = _frame(spark, ["", "\r", "A,R1,2024,1,2"])
    assert landing.lenient_rows(landing.data_lines(df), keep=["line_no"]).count() == 1
    refused = landing.strict_rows(landing.data_lines(df), keep=["line_no"]).filter("refusal is not null")
    assert sorted(r["line_no"] for r in refused.collect()) == [1, 2]


def test_code_length_counts_characters_and_ignores_trailing_spaces(spark):
    ok_multibyte = "ā" * 100
    lines = [
        f"{'C' * 100},R1,2024,1,2",
        f"{ok_multibyte},R1,2024,1,2",
        f"{'C' * 100}   ,R1,2024,1,2",
        f"{'C' * 101},R1,2024,1,2",
    ]
    rows = landing.strict_rows(landing.data_lines(_frame(spark, lines)), keep=["line_no"], code_limit=100)
    got = {r["line_no"]: r["refusal"] for r in rows.collect()}
    assert got == {1: None, 2: None, 3: None, 4: "value_too_long"}


field_text = st.text(alphabet=string.ascii_letters[:6] + string.digits + " +-.\"é", max_size=6)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(field_text, min_size=0, max_size=7), min_size=1, max_size=20))
def test_readers_match_plain_rules(spark, rows):
    lines = [",".join(fields) for fields in rows]
    df = _frame(spark, lines)
    lenient = {r["line_no"]: list(r)[1:] for r in landing.lenient_rows(landing.data_lines(df), keep=["line_no"]).collect()}
    strict = {r["line_no"]: r for r in landing.strict_rows(landing.data_lines(df), keep=["line_no"], code_limit=100).collect()}
    for i, line in enumerate(lines, start=1):
        if rules.record_text(line) == "":
            assert i not in lenient
        else:
            assert lenient[i] == rules.lenient(line), line
        values, why = rules.strict(line)
        assert strict[i]["refusal"] == why, line
        if why is None:
            assert list(strict[i])[1:6] == values, line
