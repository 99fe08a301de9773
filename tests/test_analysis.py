"""Repairs, spellings, exports, forecasts and reports on deliveries, against plain versions of their rules."""

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.csv_rules import split, strict, strict_text
from quayside import schemas
from quayside.operators import forecasts, repairs, similar_areas, spellings
from quayside.plans import reports
from quayside.sinks import csv_export

WHITE = "\t\n\x0b\x0c\r \x85\xa0                　"
HEADER = "anzsic06,Area,year,geo_count,ec_count"


def mended(line):
    """The repaired values of a refused line, or None, by a character scanner's fields."""
    if "," in line:
        fields = split(line)
    else:  # the scanner knows commas only, and this line has none
        fields = [f.replace(",", ";") for f in split(line.replace(";", ","))]
    if len(fields) == 6 and fields[5] == "":
        fields = fields[:5]
    if len(fields) != 5:
        return None
    for i in (2, 3, 4):
        text = (strict_text(fields[i]) or "").strip(WHITE)
        fields[i] = '"' + re.sub(r"\.0+\Z", "", text).replace('"', '""') + '"' if text else ""
        fields[i] = "" if fields[i] == '""' else fields[i]
    values, refusal = strict(",".join(fields))
    return None if refusal else tuple(v[:100] if isinstance(v, str) else v for v in values)


# Made-up lines, damaged on purpose.
DAMAGED = [
    "A;R1;2024;1;2", 'A;"R;1";2024;1;2', "A,R1,2024,1,2,", 'A,R1,2024,1,2,""', "A,R1,2024,1,2,3", "A,R1,2024,1",
    "A,R1,\xa02024,1,2", "A,R1,2024,12.0,2.50", "A,R1,2024,.0,　", 'A,R1,"2024.00"," 7 ",2.', "A,R1,20x4,1,2",
    'A,R1,2024,"""5""",1', "A,R1,2024,3000000000.0,1", "", ";;;;", "A;R1;2024;1;2;", "A,R1,2024.0,1,2\r", "A" * 101 + ",R1,2024,1,2",
]


def test_repairs_of_odd_lines(spark):
    rows = [("x.csv", n, line) for n, line in enumerate([HEADER, *DAMAGED])]
    found = repairs.repair_refused_lines(spark.createDataFrame(rows, "object_key string, line_no long, line string")).collect()
    assert {r.line_no for r in found} == {n for n, line in enumerate(DAMAGED, 1) if strict(line)[1]}
    for r in found:
        values = mended(r.line)
        assert (r.repaired, tuple(r[c] for c in schemas.DATA_COLUMNS)) == (values is not None, values or (None,) * 5), r.line
        assert (r.reason is None) == r.repaired
    assert sum(r.repaired for r in found) >= 8


def test_repairs_of_stored_objects(spark, sf001):
    refused = {(r.object_key, r.line_no): r.line for r in reports.strict_reject_lines(spark, sf001).collect()}
    found = reports.repair_refused_lines(spark, sf001).collect()
    assert Counter((r.object_key, r.line_no) for r in found) == Counter(refused.keys())
    for r in found:
        assert (tuple(r[3:]) if r.repaired else None) == mended(refused[r.object_key, r.line_no])


def test_spellings(spark, odd):
    counted = defaultdict(lambda: [0, 0])
    for table, name in enumerate(["raw_units", "staged_units"]):
        for row in spark.read.parquet(f"{odd}/{name}.parquet").select(*schemas.CODE_COLUMNS).collect():
            for column, text in row.asDict().items():
                if text is not None:
                    counted[column, text][table] += 1
    wanted = set()
    for (column, text), rows in counted.items():
        code = "".join(c for c in unicodedata.normalize("NFKC", text) if c not in WHITE + '"')
        code = "".join(c.upper() if "a" <= c <= "z" else c for c in code)
        form = r"[A-Z][0-9]{0,4}" if column == "anzsic_code" else r"A[0-9]{6}"
        wanted.add((column, text, code if re.fullmatch(form, code) else None, *rows))
    assert {tuple(r) for r in reports.code_spelling_map(spark, odd).collect()} == wanted


def test_spellings_of_one_code(spark):
    texts = ["a01", "Ａ０１", ' "A 01" ', "A　0\xa01", "A01"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(spellings.plain_code(F.col("t")))
    assert {r[0] for r in rows.collect()} == {"A01"}


ODD_TEXTS = [None, "", " ", "NULL", " a ", "a,b", 'a"b', '"', '""', '"a"', "a\\", '\\"', "a\rb", "a\r", "a\nb", "\n", "\r\n", "\n\n\"\n", "　é", "#x", "'", "﻿a", ";", "\t"]


def test_exported_rows_come_back(spark, scratch):
    rows = [(n, a, b, n % 3 or None, None, -n, None) for n, (a, b) in enumerate((a, b) for a in ODD_TEXTS for b in ODD_TEXTS)]
    raw = spark.createDataFrame(rows, schemas.RAW)
    csv_export.export_csv(raw.repartition(3), f"{scratch}/out")
    for file in spark.sparkContext.wholeTextFiles(f"{scratch}/out").collect():
        assert file[1] == "" or file[1].startswith(HEADER + "\n")
    found = csv_export.read_exported(spark, f"{scratch}/out")
    assert Counter(map(tuple, found.collect())) == Counter(tuple(r[1:6]) for r in rows)


def test_export_of_the_raw_table(spark, odd):
    wanted = reports.raw_latest_per_key(spark, odd).select(*schemas.DATA_COLUMNS)
    assert Counter(map(tuple, reports.raw_export_csv(spark, odd).collect())) == Counter(map(tuple, wanted.collect()))


def test_forecasts_beat_the_last_count(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    raw = spark.read.parquet(f"{folder}/raw_units.parquet")
    found = reports.unit_count_forecast(spark, folder)
    later = reports.raw_latest_per_key(spark, folder).where("observation_year = 2024").select(*forecasts.PAIR, "geographic_count")
    judged = found.join(later.dropna(), forecasts.PAIR).selectExpr(
        "count(*)", "avg(abs(forecast - geographic_count))", "avg(abs(last_count - geographic_count))"
    )
    pairs, error, plain_error = judged.first()
    assert pairs >= 500 and error <= plain_error
    assert found.where("forecast IS NULL OR isnan(forecast)").isEmpty()
    earlier = forecasts.unit_count_forecast(raw.where("observation_year < 2024"))
    assert found.exceptAll(earlier).isEmpty() and earlier.exceptAll(found).isEmpty()


def test_forecasts_follow_a_trend(spark):
    rows = [(10 * p + y, f"C{p}", "A1", 2000 + y, 100 * p + 7 * y, 1, None) for p in range(5) for y in range(6)]
    rows.append((99, "D", "A1", 2001, 5, 1, None))
    found = forecasts.unit_count_forecast(spark.createDataFrame(rows, schemas.RAW), 2006).collect()
    assert {(r.anzsic_code, r.last_count, r.forecast) for r in found} == {(f"C{p}", 100 * p + 35, 100 * p + 42) for p in range(5)} | {("D", 5, 5)}
    assert forecasts.unit_count_forecast(spark.createDataFrame([], schemas.RAW)).collect() == []


def test_similar_areas_in_several_groups(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_units.parquet")
    found = similar_areas.similar_areas(raw, group_areas=500)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, reports.similar_areas(spark, odd).collect()))
    assert similar_areas.similar_areas(spark.createDataFrame([], schemas.RAW)).collect() == []


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_producers(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    objects = spark.read.parquet(f"{folder}/landing_objects.parquet").collect()
    preflight = {r.object_key: r.data_lines for r in reports.object_load_preflight(spark, folder).collect()}
    refused = Counter(r.object_key for r in reports.strict_reject_lines(spark, folder).collect())
    status = {r.object_key: r.status for r in reports.object_transfer_audit(spark, folder).collect()}
    wanted = defaultdict(lambda: [0] * 6)
    for o in objects:
        day = o.arrived_at.astimezone(dt.timezone.utc).date()
        said = [1, preflight[o.object_key], refused[o.object_key], refused[o.object_key] > 0]
        said += [status[o.object_key] == s for s in ("damaged", "unrecorded")]
        group = wanted[o.producer, day.replace(day=1)]
        group[:] = [a + b for a, b in zip(group, said, strict=True)]
    found = {(r.producer, r.month): list(r[2:]) for r in reports.producer_quality_report(spark, folder).collect()}
    assert found == {key: [*v, v[2] / v[1] if v[1] else None] for key, v in wanted.items()}
