"""Request outcomes and never-loaded objects, against a request-by-request simulation."""

from collections import Counter

import pytest

from quayside.plans import reports
from tests import sequential


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_load_request_outcomes(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    want, _, _ = sequential.run_requests(folder)
    got = {r["run_id"]: tuple(r)[1:] for r in reports.load_request_outcomes(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_unloaded_objects(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    outcomes, _, _ = sequential.run_requests(folder)
    requests = sequential.read(folder, "load_requests")
    listing = sequential.read(folder, "landing_objects")
    want = []
    for o in listing:
        uri = f"s3://{o['bucket']}/{o['object_key']}"
        for job in ("raw_ingest", "staging_transform"):
            mine = [q for q in requests if q["input_path"] == uri and q["job"] == job]
            if not any(outcomes[q["run_id"]][1] == "loaded" for q in mine):
                want.append((o["object_key"], job, len(mine), sequential.utc_naive(o["arrived_at"])))
    got = [(r[0], r[1], r[2], sequential.utc_naive(r[3])) for r in reports.unloaded_objects(spark, folder).collect()]
    assert Counter(got) == Counter(want)
