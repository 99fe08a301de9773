"""The two load jobs and their variants, writing to folder tables.

* :func:`raw_ingest`: strict, all-or-nothing load of one object into the
  keyed raw table, keys continuing after the table's largest key.
* :func:`staging_transform`: lenient load of one object, renamed, stamped and
  labelled, appended to the keyless staging table.
* :func:`staging_transform_overwrite`, :func:`staging_merge_by_natural_key`,
  :func:`raw_upsert_natural_key`: the same rows replacing, merging into or
  upserting into the target, each published in one step.
* :func:`raw_ingest_with_quarantine`: every good line of every object into the
  raw table, refused lines into a quarantine table, published together.

Every job validates every field of every line before anything is published, and
publishes with one rename.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions import csv_fields as cf
from quayside.functions.values import load_time_literal
from quayside.operators import audits, columns, keys
from quayside.operators.repeated_loads import drop_repeated_loads, repeated_loads
from quayside.operators.sizing import broadcast_if_small
from quayside.session import materialize, stored
from quayside.sinks.folder import DATA, FolderTable, LoadRejected
from quayside.sources import csv_files, landing
from quayside.sources.tables import Landing

log = logging.getLogger("quayside.loads")

QUARANTINE = "quarantine"
PARSE_ERROR = "parse_error"
MISSING_OBJECT = "missing_object"


@dataclass
class LoadResult:
    rows: int
    first_record_id: int | None = None
    last_record_id: int | None = None


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """Print the schema and ``n`` untruncated rows to the job's output; return those rows.

    Only ``n`` rows are computed (the limit stops the scan early); which rows
    they are is not specified.
    """
    shown = rows.limit(n)
    print(rows.schema.treeString(), end="")
    shown.show(n, truncate=False)
    return shown


def _require(land: Landing, uri: str) -> str:
    bucket, key = landing.split_uri(uri)
    landing.require_object(land.objects, bucket, key)
    return key


def _object_data(land: Landing, key: str) -> DataFrame:
    return landing.data_lines(landing.object_lines(land.lines, key))


def _refuse(name: str, bad: int, unparsed: int, first: int | None) -> None:
    """Raise if a strict load met ``bad`` refused lines, of which ``unparsed`` can't be parsed."""
    if bad:
        raise LoadRejected(PARSE_ERROR if unparsed else cf.REFUSE_TOO_LONG, f"{name} line {first}")


def _refusals() -> list[Column]:
    """Aggregates over strictly parsed rows with 100-character refusals, in the order of :func:`_refuse`."""
    refused = F.col("refusal").isNotNull()
    return [
        F.count_if(refused).alias("bad"),
        F.count_if(F.col("refusal").isin(cf.PARSE_REFUSALS)).alias("unparsed"),
        F.min(F.when(refused, F.col("line_no"))).alias("first"),
    ]


def raw_rows(numbered: DataFrame, at: str | dt.datetime | None) -> DataFrame:
    """Strict rows with ``record_id`` as raw target rows: rename, cut, stamp, project."""
    return (
        numbered.transform(columns.rename_columns)
        .transform(columns.cut_codes, schemas.RAW)
        .transform(columns.add_ingestion_timestamp, at)
        .transform(columns.select_target_order, schemas.RAW)
    )


def raw_ingest(land: Landing, uri: str, target: FolderTable, at: str | dt.datetime | None = None) -> LoadResult:
    """Load one object strictly and all-or-nothing into the keyed raw table.

    Raises :class:`~quayside.sources.landing.ObjectNotFound` for a missing
    object and :class:`~quayside.sinks.folder.LoadRejected` when any line is
    refused; in both cases nothing is published.
    """
    target.create_if_absent(schemas.RAW)
    return _ingest(landing.object_lines(land.lines, _require(land, uri)), uri, target, at)


def raw_ingest_file(spark: SparkSession, path: str, target: FolderTable, at: str | dt.datetime | None = None) -> LoadResult:
    """:func:`raw_ingest` of a stored file, named by its path.

    The file is read in parallel; line breaks inside double quotes are data. A path
    that doesn't exist is an error, an empty file adds nothing.
    """
    target.create_if_absent(schemas.RAW)
    return _ingest(csv_files.object_lines(spark, path, join_breaks=True), path, target, at)


def _ingest(lines: DataFrame, name: str, target: FolderTable, at: str | dt.datetime | None) -> LoadResult:
    """Append an object's lines, header first, to the raw table; refuse all if one is bad.

    Lines are numbered before they are parsed, and parsed once, on their way into the
    staged files. What the parser refused is counted there too, and decides whether the
    files are published.
    """
    state = target.state()
    start = (target.largest("record_id", schemas.RAW) or 0) + 1
    numbered = keys.positions(lines, "line_no", "place").withColumn("record_id", F.col("place") + (start - 1))
    parsed = landing.strict_rows(numbered, keep=["line_no", "place", "record_id"], code_limit=schemas.CODE_LENGTH)
    # The header, at place 0, can say anything in valid UTF-8.
    refusal = F.when((F.col("place") > 0) | (F.col("refusal") == cf.REFUSE_ENCODING), F.col("refusal"))
    seen = Observation()
    rows = parsed.withColumn("refusal", refusal).observe(seen, *_refusals()).where("place > 0")

    def check(landed: dict[str, int]) -> None:
        if seen.get["bad"]:
            # Only a refused load is read again, to say what is wrong with it.
            log.warning("%s refused; bad values by column: %s", name, audits.described(audits.enforce_column_types(lines)))
        _refuse(name, **seen.get)
        keys.check_key_range(start, landed[DATA])

    count = target.append(raw_rows(rows, at), tag="raw", based_on=state, check=check)
    return LoadResult(count, start if count else None, start + count - 1 if count else None)


def _lenient_object(land: Landing, key: str) -> DataFrame:
    rows = landing.lenient_rows(_object_data(land, key), keep=[])
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def _lenient_too_long(rows: DataFrame) -> bool:
    long_code = cf.too_long(F.col("anzsic06"), schemas.CODE_LENGTH) | cf.too_long(F.col("Area"), schemas.CODE_LENGTH)
    return rows.filter(long_code).limit(1).count() > 0


def _staging_batch(land: Landing, uri: str, at) -> tuple[DataFrame, DataFrame, int]:
    key = _require(land, uri)
    parsed = _lenient_object(land, key)
    if _lenient_too_long(parsed):
        parsed.unpersist()
        raise LoadRejected(cf.REFUSE_TOO_LONG, uri)
    return parsed, columns.staging_rows(parsed, at), parsed.count()


def staging_transform(
    land: Landing, uri: str, target: FolderTable, at: str | dt.datetime | None = None, show: bool = True
) -> LoadResult:
    """Read one object leniently, preview it and append it to the staging table."""
    target.create_if_absent(schemas.STAGING)
    at = at if at is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parsed, rows, count = _staging_batch(land, uri, at)
    try:
        if show:
            preview(rows)
        target.append(rows, tag="staging", expected_rows=count)
    finally:
        parsed.unpersist()
    return LoadResult(count)


def staging_transform_overwrite(
    land: Landing, uri: str, target: FolderTable, at: str | dt.datetime | None = None
) -> LoadResult:
    """Replace the staging table's rows with one object's rows, in one step."""
    target.create_if_absent(schemas.STAGING)
    at = at if at is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parsed, rows, count = _staging_batch(land, uri, at)
    try:
        target.overwrite(rows, tag="overwrite", expected_rows=count)
    finally:
        parsed.unpersist()
    return LoadResult(count)


def _full_key(df: DataFrame, key: list[str]):
    cond = F.col(key[0]).isNotNull()
    for k in key[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def staging_merge_by_natural_key(
    land: Landing, uri: str, target: FolderTable, at: str | dt.datetime | None = None, key: list[str] | None = None
) -> LoadResult:
    """Replace all staged rows sharing a natural key with the object's rows.

    Rows with a NULL key part never match and always stay. The new table is
    published as one overwrite.
    """
    key = key or schemas.NATURAL_KEY
    target.create_if_absent(schemas.STAGING)
    at = at if at is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parsed, rows, count = _staging_batch(land, uri, at)
    try:
        current = target.read(schema=schemas.STAGING)
        # the object's keys are the small side: the table streams past them
        new_keys = broadcast_if_small(rows.filter(_full_key(rows, key)).select(*key).distinct())
        kept = current.join(new_keys, key, "left_anti")
        merged = kept.unionByName(rows)
        target.overwrite(merged, tag="merge")
    finally:
        parsed.unpersist()
    return LoadResult(count)


def raw_upsert_natural_key(
    land: Landing, uri: str, target: FolderTable, at: str | dt.datetime | None = None, key: list[str] | None = None
) -> LoadResult:
    """Merge one object into the raw table by natural key.

    Among lines sharing a full key the last by ``line_no`` counts; existing
    rows with that key take its counts and the load time and keep their
    ``record_id``. Other counted lines, and every line with a NULL key part,
    are inserted with new keys in ``line_no`` order. The whole table is
    published as one overwrite.
    """
    key = key or schemas.NATURAL_KEY
    target.create_if_absent(schemas.RAW)
    at = at if at is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    obj = _require(land, uri)
    parsed = landing.strict_rows(_object_data(land, obj), keep=["object_key", "line_no"], code_limit=schemas.CODE_LENGTH)
    state = target.state()
    with stored(parsed) as parsed:
        _refuse(uri, *parsed.agg(*_refusals()).first())
        rows = parsed.transform(columns.rename_columns).transform(columns.cut_codes, schemas.RAW)
        full = _full_key(rows, key)
        last = (
            rows.filter(full)
            .groupBy(*key)
            .agg(F.max(F.struct("line_no", "geographic_count", "economic_count")).alias("_last"))
            .select(*key, "_last.line_no", "_last.geographic_count", "_last.economic_count")
        )
        current = target.read(schema=schemas.RAW)
        # one row per key of the object: the small side of both joins with the table
        last = broadcast_if_small(last)
        matched = current.join(last.select(*key), key, "left_semi").select(*key).distinct()
        stamp = load_time_literal(at)
        updates = broadcast_if_small(last.join(matched, key, "left_semi"))
        updated = (
            current.alias("c")
            .join(updates.alias("u"), key, "left")
            .select(
                "record_id",
                *key,
                *[
                    F.when(F.col("u.line_no").isNotNull(), F.col(f"u.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
                    for c in ("geographic_count", "economic_count")
                ],
                F.when(F.col("u.line_no").isNotNull(), stamp).otherwise(F.col("c.ingestion_timestamp")).alias("ingestion_timestamp"),
            )
        )
        inserts = (
            rows.filter(~full)
            .unionByName(rows.join(last.join(matched, key, "left_anti").select(*key, "line_no"), [*key, "line_no"], "left_semi"))
        )
        start = (target.largest("record_id", schemas.RAW) or 0) + 1
        with stored(inserts) as inserts:
            n_new = inserts.count()
            keys.check_key_range(start, n_new)
            numbered = keys.positions(inserts, "line_no", "place").withColumn("record_id", F.col("place") + start)
            inserted = numbered.transform(columns.add_ingestion_timestamp, at).transform(columns.select_target_order, schemas.RAW)
            merged = updated.transform(columns.select_target_order, schemas.RAW).unionByName(inserted)
            target.overwrite(merged, tag="upsert", based_on=state)
        return LoadResult(n_new, start if n_new else None, start + n_new - 1 if n_new else None)


def raw_ingest_with_quarantine(
    land: Landing, target: FolderTable, at: str | dt.datetime | None = None, prefix: str = ""
) -> LoadResult:
    """Load every accepted line of every listed object; refused lines go to quarantine.

    Keys follow ``object_key`` then ``line_no`` over the accepted lines. The
    accepted rows and the quarantine are published by the same rename.
    """
    target.create_if_absent(schemas.RAW)
    listed = land.objects.filter(F.col("object_key").startswith(prefix)).select("object_key").distinct()
    lines = land.lines.join(listed, "object_key", "left_semi")
    parsed = landing.strict_rows(
        landing.data_lines(lines), keep=["object_key", "line_no", "line"], code_limit=schemas.CODE_LENGTH
    )
    state = target.state()
    start = (target.largest("record_id", schemas.RAW) or 0) + 1
    with stored(parsed.withColumn("line", F.when(F.col("refusal").isNotNull(), F.col("line")))) as parsed:
        accepted = parsed.where("refusal IS NULL").drop("line", "refusal")
        refused = parsed.where("refusal IS NOT NULL").select("object_key", "line_no", "line", F.col("refusal").alias("reason"))
        counts = accepted.groupBy("object_key").agg(F.count(F.lit(1)).alias("rows"))
        before = broadcast_if_small(keys.running_total(counts, ["object_key"], "rows", "before").drop("rows"))
        placed = keys.positions(accepted, "line_no", "place", within=("object_key",)).join(before, "object_key")
        numbered = placed.withColumn("record_id", F.col("place") + F.col("before") + start)
        members = {DATA: raw_rows(numbered, at), QUARANTINE: refused}
        count = accepted.count()
        keys.check_key_range(start, count)
        target.load(members, "delta", "quarantine", {DATA: count}, based_on=state)
    return LoadResult(count, start if count else None, start + count - 1 if count else None)


def remove_repeated_loads(target: FolderTable) -> DataFrame:
    """Remove all loads of the raw table that only repeat an earlier one, in one step.

    Returns each removed load with an earlier one that holds its rows
    (:func:`~quayside.operators.repeated_loads.repeated_loads`). A table without any
    isn't rewritten.
    """
    state = target.state()
    rows = target.read(schema=schemas.RAW)
    removed = materialize(repeated_loads(rows))
    if not removed.isEmpty():
        target.overwrite(drop_repeated_loads(rows, removed), tag="repeats", based_on=state)
    return removed
