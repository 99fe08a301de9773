"""Did every object arrive as it was sent? Compares stored lines with the sender's chunk records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines of an object that are matched with its chunks together.
BLOCK_LINES = 4096
_RANGE = ["object_key", "first_line_no", "last_line_no"]


def object_transfer_audit(objects: DataFrame, lines: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per listed or sent object: its bytes sent and arrived, its damaged chunks, and a status.

    A chunk is intact when its lines, each with a newline, have the recorded size
    and MD5 (a null MD5 isn't compared). ``status`` is the first that applies of
    ``missing``, ``unrecorded``, ``damaged``, ``extra_lines`` and ``complete``.

    Lines meet chunks by object and block of line numbers, so a large object is
    spread over many tasks. One task at a time holds one chunk, as an MD5 needs.
    """
    block = lambda line_no: F.floor(F.col(line_no) / BLOCK_LINES)
    ranges = (
        chunks.select(*_RANGE)
        .distinct()
        .where("first_line_no <= last_line_no")
        .withColumn("block", F.explode(F.sequence(block("first_line_no"), block("last_line_no"))))
    )
    size = F.octet_length("line") + 1
    placed = lines.withColumn("block", block("line_no")).join(ranges, ["object_key", "block"], "left")
    inside = F.col("line_no").between(F.col("first_line_no"), F.col("last_line_no"))
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    arrived = (
        placed.where(inside)
        .groupBy(*_RANGE)
        .agg(F.sum(size).alias("bytes"), in_order.alias("lines"))
        .select(*_RANGE, "bytes", F.md5(F.concat(F.array_join("lines.line", "\n"), F.lit("\n")).cast("binary")).alias("digest"))
    )
    # A block can hold parts of several chunks, so a line counts as extra only if none of them has it.
    extra = (
        placed.groupBy("object_key", "line_no")
        .agg(F.max(F.coalesce(inside, F.lit(False))).alias("sent"))
        .where("NOT sent")
        .select("object_key")
        .distinct()
        .withColumn("extra", F.lit(True))
    )
    empty = F.md5(F.lit("").cast("binary"))
    same_size = F.coalesce("bytes", F.lit(0)) == F.col("byte_size")
    same_digest = F.col("md5").isNull() | (F.lower("md5") == F.coalesce("digest", empty))
    sent = (
        chunks.join(arrived, _RANGE, "left")
        .withColumn("bad", ~(same_size & same_digest))
        .groupBy("object_key")
        .agg(
            F.sum("byte_size").alias("sent_bytes"),
            F.count_if("bad").alias("bad_chunks"),
            F.min(F.when(F.col("bad"), F.col("first_line_no"))).alias("first_bad_line"),
        )
    )
    listed = objects.select("object_key").distinct().withColumn("listed", F.lit(True))
    stored = lines.groupBy("object_key").agg(F.sum(size).alias("arrived_bytes"))
    status = (
        F.when(F.col("listed").isNull(), "missing")
        .when(F.col("bad_chunks").isNull(), "unrecorded")
        .when(F.col("bad_chunks") > 0, "damaged")
        .when(F.col("extra").isNotNull(), "extra_lines")
        .otherwise("complete")
    )
    return (
        listed.join(sent, "object_key", "full")
        .join(stored, "object_key", "left")
        .join(extra, "object_key", "left")
        .select(
            "object_key",
            status.alias("status"),
            "sent_bytes",
            F.coalesce("arrived_bytes", F.lit(0)).cast("long").alias("arrived_bytes"),
            F.coalesce("bad_chunks", F.lit(0)).cast("long").alias("bad_chunks"),
            "first_bad_line",
        )
    )


class DamagedObject(ValueError):
    """An object did not arrive as it was sent."""


def require_whole(objects: DataFrame, lines: DataFrame, chunks: DataFrame, key: str) -> None:
    """Raise :class:`DamagedObject` if the object is missing, damaged or longer than what was sent.

    Call it before a load. Objects without chunk records can't be checked and pass.
    """
    mine = F.col("object_key") == key
    found = object_transfer_audit(objects.where(mine), lines.where(mine), chunks.where(mine)).first()
    status = found["status"] if found else "missing"
    if status not in ("complete", "unrecorded"):
        raise DamagedObject(f"{key}: {status}")


OBJECT_TRANSFER_AUDIT_SQL = """
WITH per_chunk AS (
  SELECT c.object_key, c.first_line_no, c.byte_size, c.md5,
         coalesce(sum(strlen(l.line) + 1), 0) AS bytes,
         md5(coalesce(string_agg(l.line || chr(10), '' ORDER BY l.line_no), '')) AS digest
  FROM upload_chunks c LEFT JOIN landing_lines l
    ON l.object_key = c.object_key AND l.line_no BETWEEN c.first_line_no AND c.last_line_no
  GROUP BY ALL),
sent AS (
  SELECT object_key, sum(byte_size)::BIGINT AS sent_bytes,
         count(*) FILTER (WHERE bytes <> byte_size OR lower(md5) <> digest) AS bad_chunks,
         min(first_line_no) FILTER (WHERE bytes <> byte_size OR lower(md5) <> digest) AS first_bad_line
  FROM per_chunk GROUP BY object_key),
stored AS (SELECT object_key, sum(strlen(line) + 1)::BIGINT AS arrived_bytes FROM landing_lines GROUP BY object_key),
extra AS (
  SELECT DISTINCT object_key FROM landing_lines l WHERE NOT EXISTS (
    SELECT 1 FROM upload_chunks c
    WHERE c.object_key = l.object_key AND l.line_no BETWEEN c.first_line_no AND c.last_line_no))
SELECT k.object_key,
       CASE WHEN k.object_key NOT IN (SELECT object_key FROM landing_objects) THEN 'missing'
            WHEN s.object_key IS NULL THEN 'unrecorded'
            WHEN s.bad_chunks > 0 THEN 'damaged'
            WHEN k.object_key IN (SELECT object_key FROM extra) THEN 'extra_lines'
            ELSE 'complete' END AS status,
       s.sent_bytes, coalesce(a.arrived_bytes, 0) AS arrived_bytes, coalesce(s.bad_chunks, 0) AS bad_chunks, s.first_bad_line
FROM (SELECT object_key FROM landing_objects UNION SELECT object_key FROM upload_chunks) k
LEFT JOIN sent s USING (object_key) LEFT JOIN stored a USING (object_key)
"""
