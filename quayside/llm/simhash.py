"""Near duplicates by SimHash: fingerprints that differ in at most three bits.

Two 64-bit fingerprints that differ in three bits or fewer differ in at most one
bit in one of their halves. So each fingerprint is filed once for every bit of
either half, under that half without the bit; partners meet in at least one file
and are compared there in full.

A file that many fingerprints share is not compared pair by pair: its rows are
filed again, in the same way, by the half that is still free. After three such
steps a file leaves eleven bits open and so holds 2,048 fingerprints at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import component_of
from quayside.llm.text_arrays import LOWER_ASCII
from quayside.session import materialize

BITS = 64
FULL_FILE = 2048
_BLOCK = 1 << 16
_LOWER = LOWER_ASCII.tobytes()


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    Words are separated by ASCII white space, A-Z count as a-z, and a text with
    fewer words than a shingle is one shingle. A bit is set if more than half
    of the shingles' XXH64 values (seed 42) have it.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    count = max(len(words) - shingle_words + 1, 1)
    starts = [0, *(ends[: count - 1] + 1).tolist()]
    stops = ends[-count:].tolist()
    ones = np.zeros(BITS, np.int64)
    for k in range(0, count, _BLOCK):
        spans = zip(starts[k : k + _BLOCK], stops[k : k + _BLOCK], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is a signed 64-bit number."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, fingerprint long")


def _file(rows: DataFrame, width: int) -> DataFrame:
    """``rows(fingerprint, file, free)`` filed by each half of their ``width`` free bits.

    ``free`` is the position of the first free bit. Each row comes back ``width``
    times, once for each bit that its new file leaves out.
    """
    half = width // 2
    bit = F.col("bit")
    upper = (bit >= half).cast("int")
    segment = F.call_function("shiftrightunsigned", F.col("fingerprint"), F.col("free") + upper * half)
    segment = segment.bitwiseAND(F.lit((1 << half) - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit % half)
    return rows.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(width - 1)))).select(
        "fingerprint",
        F.xxhash64("file", "free", bit, segment.bitwiseAND(F.bitwise_not(one))).alias("file"),
        (F.col("free") + (1 - upper) * half).alias("free"),
    )


def _joined(members: np.ndarray, distance: int) -> np.ndarray:
    """The smallest position that each member reaches by links within the file."""
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= distance
    reach = np.arange(len(members))
    while True:
        further = np.where(near, reach, len(members)).min(axis=1)
        if (further == reach).all():
            return reach
        reach = further


def _compare(distance: int):
    """Links within files from rows sorted by file; rows of too full files go back unchanged."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("file", pa.int64()), ("free", pa.int32())])

    def batch_of(a, b, file=None, free=None):
        nothing = lambda kind: pa.nulls(len(a), kind)
        columns = [a.view(np.int64), b.view(np.int64), nothing(pa.int64()) if file is None else file]
        columns.append(nothing(pa.int32()) if free is None else free)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    def linked(prints: np.ndarray, files: np.ndarray, free: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, files[1:] != files[:-1]])
        sizes = np.diff(np.r_[starts, len(files)])
        first = starts[sizes == 2]
        a, b = prints[first], prints[first + 1]
        near = np.bitwise_count(a ^ b) <= distance
        found = [(a[near], b[near])]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            members = prints[start : start + size]
            if size > FULL_FILE:
                yield batch_of(members, members, files[start : start + size], free[start : start + size])
                continue
            reach = _joined(members, distance)
            moved = reach != np.arange(size)
            found.append((members[moved], members[reach[moved]]))
        yield batch_of(*(np.concatenate(side) for side in zip(*found, strict=True)))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
        full = None  # a file known to be too full, of which more rows may come
        for batch in batches:
            new = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            new[0] = new[0].view(np.uint64)
            prints, files, free = (np.concatenate(pair) for pair in zip(held, new, strict=True))
            if full is not None:
                end = int(np.searchsorted(files, full, side="right")) if len(files) else 0
                if end:
                    yield batch_of(prints[:end], prints[:end], files[:end], free[:end])
                prints, files, free = prints[end:], files[end:], free[end:]
                full = full if not len(files) else None
            if not len(files):
                held = [prints, files, free]
                continue
            last = int(np.searchsorted(files, files[-1]))
            if len(files) - last > FULL_FILE:
                full, last = files[-1], len(files)
            if last:
                yield from linked(prints[:last], files[:last], free[:last])
            held = [prints[last:], files[last:], free[last:]]
        if len(held[0]):
            yield from linked(*held)

    return of_batches


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all values of ``prints(fingerprint)`` within ``distance`` bits.

    Fingerprints within ``distance`` (3 at most) of each other end up connected,
    others only through such steps; not every pair gets a link of its own.
    """
    if not 0 <= distance <= 3:
        raise ValueError("halves differing in at most one bit find distances up to 3")
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("file"), F.lit(0).alias("free")).distinct()
    links, width = None, BITS
    while width >= 16:
        filed = _file(rows, width).repartition("file").sortWithinPartitions("file")
        found = materialize(
            filed.select("fingerprint", "file", "free").mapInArrow(
                _compare(distance), "a long, b long, file long, free int"
            )
        )
        here = found.where("file IS NULL").select("a", "b")
        links = here if links is None else links.union(here)
        rows = found.where("file IS NOT NULL").select(F.col("a").alias("fingerprint"), "file", "free")
        if rows.isEmpty():
            break
        width //= 2
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 lowercase hexadecimal digits. ``component_id`` is the
    smallest doc_id that a row reaches over links between fingerprints at most
    ``distance`` bits apart, its own included. Null and wordless texts have
    fingerprint zero, which is linked like any other; rows without a doc_id
    don't count for the smallest. Other columns are ignored.
    """
    known = materialize(fingerprints(docs, shingle_words))
    group = component_of(near_links(known.select("fingerprint"), distance))
    # The smallest id of each fingerprint first, so that no later step meets all copies of a text.
    prints = known.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    prints = prints.join(group, prints.fingerprint == group.node, "left").select(
        "fingerprint", "first", F.coalesce("low", "fingerprint").alias("root")
    )
    smallest = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    return known.join(prints.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
