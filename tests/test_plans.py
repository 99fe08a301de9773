"""Physical plans: built-in expressions only, no needless shuffles, pushdown and pruning reach the scan."""

import contextlib
import io
import re

import pytest

from quayside.operators import columns, keys
from quayside.plans import reports
from quayside.sources import landing


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "query",
    [reports.staging_rows, reports.strict_reject_lines, reports.object_load_preflight, reports.reader_disagreements,
     reports.enforce_column_types, reports.raw_latest_per_key, reports.load_request_outcomes],
)
def test_no_python_in_plans(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert not any(node in text for node in PY_NODES)


def test_staging_rows_add_no_shuffle(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    one = landing.object_lines(lines, reports.FULL_EXPORT_KEY)
    text = plan(columns.staging_rows(landing.scan_csv_schema(one), reports.DEFAULT_LOAD_TIME))
    assert not re.search(r"Exchange (hashpartitioning|rangepartitioning|RoundRobin|SinglePartition)", text)
    assert "EqualTo(object_key,exports/unit-counts/full/" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(reports.check_primary_key(spark, sf001))
    raw_scan = [line for line in text.splitlines() if "raw_units.parquet" in line][0]
    read = re.search(r"ReadSchema: struct<([^>]*)>", raw_scan).group(1)
    assert read == "anzsic_code:string,area_code:string,observation_year:int"


def test_dense_index_windows_only_over_partition_counts(spark, sf001):
    lines = landing.object_lines(spark.read.parquet(f"{sf001}/landing_lines.parquet"), "exports/unit-counts/full/unit_counts_all_industries_all_areas.csv")
    text = plan(keys.dense_index(lines, ["line_no"], "rid", start=1))
    windows = [line for line in text.splitlines() if "Window" in line]
    assert windows and all("_dense_part" in line and "_n" in line for line in windows)
