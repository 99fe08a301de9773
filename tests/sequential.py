"""Plain-Python, one-request-at-a-time statement of the load jobs, for checking the batch loaders."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from tests import csv_rules as rules


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def objects_data(folder):
    lines = read(folder, "landing_lines")
    heads = {}
    for r in lines:
        heads[r["object_key"]] = min(heads.get(r["object_key"], r["line_no"]), r["line_no"])
    data = {k: [] for k in heads}
    for r in lines:
        if r["line_no"] != heads[r["object_key"]]:
            data[r["object_key"]].append(r)
    for rows in data.values():
        rows.sort(key=lambda r: r["line_no"])
    return data


def cut(code):
    return code[:100] if code is not None else None


def raw_verdict(rows):
    """(reason, new rows) of a strict load of one object's data lines."""
    out, reasons = [], []
    for r in rows:
        values, why = rules.strict(r["line"])
        reasons.append(why)
        out.append(values)
    if any(w in ("field_count", "bad_integer") for w in reasons):
        return "parse_error", []
    if any(w == "value_too_long" for w in reasons):
        return "value_too_long", []
    return None, [[cut(v[0]), cut(v[1]), *v[2:]] for v in out]


def staging_verdict(rows):
    out = [rules.lenient(r["line"]) for r in rows if rules.record_text(r["line"]) != ""]
    if any(v is not None and len(v.rstrip(" ")) > 100 for row in out for v in row[:2]):
        return "value_too_long", []
    return None, [[cut(row[0]), cut(row[1]), *row[2:]] for row in out]


def utc_naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def run_requests(folder):
    """Outcome per run_id, and the rows each job appended, processing requests in order."""
    listing = {f"s3://{o['bucket']}/{o['object_key']}": o["object_key"] for o in read(folder, "landing_objects")}
    data = objects_data(folder)
    next_key = max(r["record_id"] for r in read(folder, "raw_units")) + 1
    outcomes, raw_rows, staging_rows = {}, [], []
    requests = sorted(read(folder, "load_requests"), key=lambda r: (r["requested_at"], r["run_id"]))
    for q in requests:
        key = listing.get(q["input_path"])
        at = utc_naive(q["requested_at"])
        if key is None:
            outcomes[q["run_id"]] = (q["job"], "failed", "missing_object", 0, None, None)
            continue
        if q["job"] == "raw_ingest":
            why, rows = raw_verdict(data[key])
            if why:
                outcomes[q["run_id"]] = (q["job"], "failed", why, 0, None, None)
                continue
            first = next_key if rows else None
            for v in rows:
                raw_rows.append((next_key, *v, at))
                next_key += 1
            outcomes[q["run_id"]] = (q["job"], "loaded", None, len(rows), first, next_key - 1 if rows else None)
        else:
            why, rows = staging_verdict(data[key])
            if why:
                outcomes[q["run_id"]] = (q["job"], "failed", why, 0, None, None)
                continue
            for v in rows:
                label = None if v[1] is None or v[2] is None else f"{v[1]}_{v[2]}"
                staging_rows.append((*v, at, label))
            outcomes[q["run_id"]] = (q["job"], "loaded", None, len(rows), None, None)
    return outcomes, raw_rows, staging_rows
