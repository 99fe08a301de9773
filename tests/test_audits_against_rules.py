"""Audits over every stored object, checked line by line against the plain-Python rules."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from quayside.plans import reports
from tests import csv_rules as rules


def _lines(folder):
    t = pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()
    heads = {}
    for r in t:
        k = r["object_key"]
        heads[k] = min(heads.get(k, r["line_no"]), r["line_no"])
    data = [r for r in t if r["line_no"] != heads[r["object_key"]]]
    header = {r["object_key"]: r["line"] for r in t if r["line_no"] == heads[r["object_key"]]}
    return t, data, header


def _objects(folder):
    return pq.read_table(f"{folder}/landing_objects.parquet").to_pylist()


def _bag(rows):
    return Counter(tuple(r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_strict_reject_lines(spark, folder):
    _, data, _ = _lines(folder)
    want = []
    for r in data:
        _, why = rules.strict(r["line"])
        if why:
            want.append((r["object_key"], r["line_no"], r["line"], why))
    got = [tuple(x) for x in reports.strict_reject_lines(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_lenient_rows_by_position(spark, folder):
    _, data, _ = _lines(folder)
    want = [
        (r["object_key"], r["line_no"], *rules.lenient(r["line"]))
        for r in data
        if rules.record_text(r["line"]) != ""
    ]
    got = [tuple(x) for x in reports.map_columns_by_position(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_cast_int_to_string(spark, folder):
    _, data, _ = _lines(folder)
    want = []
    for r in data:
        if rules.record_text(r["line"]) == "":
            continue
        v = rules.lenient(r["line"])
        want.append((r["object_key"], r["line_no"], *[None if x is None else str(x) for x in v[2:]]))
    got = [tuple(x) for x in reports.cast_int_to_string(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_lenient_nulled_fields(spark, folder):
    _, data, _ = _lines(folder)
    want = []
    for r in data:
        if rules.record_text(r["line"]) == "":
            continue
        f = rules.split(r["line"])
        v = rules.lenient(r["line"])
        for i, name in enumerate(rules.NAMES):
            if i < len(f) and v[i] is None and f[i] not in ("", '""'):
                want.append((r["object_key"], r["line_no"], name, f[i]))
    got = [tuple(x) for x in reports.lenient_nulled_fields(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_reader_disagreements(spark, folder):
    _, data, _ = _lines(folder)
    want = []
    for r in data:
        sv, why = rules.strict(r["line"], limit=None)
        if why:
            continue
        lv = rules.lenient(r["line"])
        for name, a, b in zip(rules.NAMES, lv, sv):
            a = None if a is None else str(a)
            b = None if b is None else str(b)
            if a != b:
                want.append((r["object_key"], r["line_no"], name, a, b))
    got = [tuple(x) for x in reports.reader_disagreements(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_enforce_column_types(spark, folder):
    _, data, _ = _lines(folder)
    counts = Counter()
    cols = ["anzsic_code", "area_code", "observation_year", "geographic_count", "economic_count"]
    for r in data:
        f = rules.split(r["line"])
        if len(f) != 5:
            counts[(r["object_key"], "field_count")] += 1
            continue
        texts = [rules.strict_text(x) for x in f]
        for i, t in enumerate(texts):
            if i < 2:
                bad = t is not None and len(t.rstrip(" ")) > 100
            else:
                bad = t is not None and rules._int(t, r" *[+-]?[0-9]+ *") is None
            if bad:
                counts[(r["object_key"], cols[i])] += 1
    want = [(k, c, n) for (k, c), n in counts.items()]
    got = [tuple(x) for x in reports.enforce_column_types(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_object_control_totals(spark, folder):
    _, data, _ = _lines(folder)
    per = defaultdict(list)
    for r in data:
        if rules.record_text(r["line"]) != "":
            per[r["object_key"]].append(rules.lenient(r["line"]))
    want = []
    for o in {x["object_key"] for x in _objects(folder)}:
        rows = per.get(o, [])
        geo = [v[3] for v in rows if v[3] is not None]
        ec = [v[4] for v in rows if v[4] is not None]
        want.append(
            (o, len(rows), *[sum(1 for v in rows if v[i] is None) for i in range(5)], sum(geo) if geo else None, sum(ec) if ec else None)
        )
    got = [tuple(x) for x in reports.object_control_totals(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_object_load_preflight(spark, folder):
    _, data, _ = _lines(folder)
    per = defaultdict(list)
    for r in data:
        per[r["object_key"]].append(r)
    want = []
    for o in {x["object_key"] for x in _objects(folder)}:
        rows = per.get(o, [])
        bad = [r["line_no"] for r in rows if rules.strict(r["line"])[1]]
        long_lenient = any(
            v is not None and len(v.rstrip(" ")) > 100
            for r in rows
            if rules.record_text(r["line"]) != ""
            for v in rules.lenient(r["line"])[:2]
        )
        want.append((o, len(rows), not bad, min(bad) if bad else None, not long_lenient))
    got = [tuple(x) for x in reports.object_load_preflight(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_object_duplicate_keys(spark, folder):
    _, data, _ = _lines(folder)
    groups = defaultdict(list)
    for r in data:
        if rules.record_text(r["line"]) == "":
            continue
        v = rules.lenient(r["line"])
        if None in v[:3]:
            continue
        groups[(r["object_key"], *v[:3])].append(rules.record_text(r["line"]))
    want = [(*k, len(t), len(set(t)) == 1) for k, t in groups.items() if len(t) > 1]
    got = [tuple(x) for x in reports.object_duplicate_keys(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_header_mismatch_and_hygiene(spark, folder):
    rows, data, header = _lines(folder)
    expected = "anzsic06,Area,year,geo_count,ec_count"
    want = []
    for o, h in header.items():
        t = rules.record_text(h)
        if t != expected:
            names = t.removeprefix("\ufeff").replace('"', "").lower()
            want.append((o, h, names == expected.lower()))
    got = [tuple(x) for x in reports.header_mismatch_objects(spark, folder).collect()]
    assert _bag(got) == _bag(want)

    per = defaultdict(lambda: [0, 0, 0, 0])
    heads = {}
    for r in rows:
        k = r["object_key"]
        heads[k] = min(heads.get(k, r["line_no"]), r["line_no"])
    for r in rows:
        k, line = r["object_key"], r["line"]
        data_line = r["line_no"] != heads[k]
        c = per[k]
        c[0] += data_line
        c[1] += line.endswith("\r")
        c[2] += data_line and rules.record_text(line) == ""
        c[3] += any(ord(ch) > 127 for ch in line)
    want = [(k, *c, header[k].startswith("\ufeff")) for k, c in per.items()]
    got = [tuple(x) for x in reports.text_hygiene_report(spark, folder).collect()]
    assert _bag(got) == _bag(want)
