"""Table reports and text reports compared with their DuckDB statements."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from quayside.operators import  similar_areas
from quayside.plans import reports


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["landing_lines", "landing_objects", "raw_units", "staged_units", "load_requests", "upload_chunks"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_profile_is_close_to_exact(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW s AS SELECT * FROM read_parquet('{folder}/staged_units.parquet')")
    for r in reports.approx_column_profile(spark, folder).collect():
        c = r["column_name"]
        nulls, distinct = con.execute(f'SELECT count(*) FILTER (WHERE "{c}" IS NULL), count(DISTINCT "{c}") FROM s').fetchone()
        assert r["null_count"] == nulls
        assert abs(r["approx_distinct"] - distinct) <= 0.05 * distinct
