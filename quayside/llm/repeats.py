"""Removal of long byte strings that occur earlier in the corpus.

Texts are parsed into phrases that begin where a rolling hash is the smallest of its
neighbourhood. Equal stretches of text have such places in common, so two equal
strings of the length sought begin near the same phrase. The dictionary of phrases
that occur more than once says which places can matter at all; in most corpora that
is a small part.

Those places then meet by phrase, each with the text around it. Places with equal
surroundings repeat the first of them altogether. Where the surroundings differ, the
suffixes that begin near the phrase are ordered, and each one that equals an earlier
one over the full length is a repeat.

The places of a phrase that very many texts hold don't meet. There, Spark finds the first
place of each string of the length sought by partial minimums. The firsts are stored as
sorted arrays, in which the tasks that read the texts look up their strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.hash_arrays import bucket_of, load, new_folder, save, summed
from quayside.llm.text_arrays import RollingHash, ranges, text_chunks

LENGTH = 100
GRAM = 12  # bytes under the rolling hash that begins phrases
BLOCK = 1 << 20
HOT_PLACES = 10_000  # places of one phrase that may meet in a task
HOT_BLOCK = 8192  # places of hot phrases whose strings a task holds at a time

# A phrase in its text, the bytes that are sent along from before it, and all that are sent.
# Rows are told apart, and ordered, by ``doc`` and then ``tie``.
_PLACE = np.dtype([("phrase", "<u8"), ("doc", "<i8"), ("tie", "<i8"), ("at", "<i8"), ("left", "<i4"), ("size", "<i4")])
_SPAN = np.dtype([("doc", "<i8"), ("tie", "<i8"), ("begin", "<i8"), ("end", "<i8")])
_FIRST = np.dtype([("string", "<u8"), ("doc", "<i8"), ("tie", "<i8"), ("at", "<i8")])
_DEALT = pa.schema([("bucket", pa.int32()), ("places", pa.binary()), ("around", pa.binary()), ("spans", pa.binary())])


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def phrase_starts(hashes: RollingHash, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases begin, and in which text.

    Each string of ``length`` bytes within a text has, among its first ``reach`` + 1
    positions, one at which the rolling hash is smallest; those are the beginnings.
    """
    reach = length * 3 // 5
    grams = hashes.windows(GRAM)
    if len(grams) <= reach:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = _extreme(grams, reach + 1, np.minimum)
    # Only strings that lie within one text count.
    begin = np.arange(len(least))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = begin + length <= offsets[1:][text[: len(least)]]
    edge = np.zeros(reach, np.uint64)
    chosen = _extreme(np.concatenate([edge, np.where(whole, least, 0), edge]), reach + 1, np.maximum)
    # A place is chosen if it is the smallest of any string around it; equal hashes all count.
    starts = np.flatnonzero(chosen == grams)
    return starts, text[starts]


def _phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[RollingHash, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the text, and start, text and hash of each phrase that fits into its text."""
    hashes = RollingHash(data)
    starts, texts = phrase_starts(hashes, offsets, length)
    size = length - length * 3 // 5
    fits = starts + size <= offsets[1:][texts]
    starts, texts = starts[fits], texts[fits]
    return hashes, starts, texts, hashes.spans(starts, starts + size)


def _repeats(order: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks what has an equal hash at a smaller ``order``."""
    by = np.lexsort((order, hashes))
    first = np.r_[True, hashes[by][1:] != hashes[by][:-1]][: len(by)]
    found = np.zeros(len(by), bool)
    found[by] = order[by] > order[by][np.flatnonzero(first)][np.cumsum(first) - 1]
    return found


def _rows(places: np.ndarray) -> np.ndarray:
    """Numbers that order places by their rows, leaving room for the position."""
    by = np.lexsort((places["tie"], places["doc"]))
    docs, ties = places["doc"][by], places["tie"][by]
    numbers = np.zeros(len(by), np.int64)
    numbers[by[1:]] = np.cumsum((docs[1:] != docs[:-1]) | (ties[1:] != ties[:-1]))
    return numbers << 40


def _spans(places: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    found = np.zeros(len(places), _SPAN)
    found["doc"], found["tie"], found["begin"], found["end"] = places["doc"], places["tie"], begins, ends
    return found


def _whole(places: np.ndarray) -> np.ndarray:
    """Spans of all that was sent along with each place."""
    begins = places["at"] - places["left"]
    return _spans(places, begins, begins + places["size"])


def _strings_around(starts: np.ndarray, begins: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` bytes begin that lie between ``begins`` and ``ends`` and begin at ``starts`` at the latest."""
    if not len(starts):
        return starts
    stops = begins + np.clip(ends - begins - length + 1, 0, starts - begins + 1)
    low, size = begins.min(), int(stops.max() - begins.min()) + 1
    opened, closed = (np.bincount(x - low, minlength=size) for x in (begins, stops))
    return np.flatnonzero(np.cumsum(opened[:size] - closed)) + low


def _compare(places: np.ndarray, data: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Spans of the strings that occur earlier, among places with all others of their phrases."""
    hashes = RollingHash(data)
    begins = np.cumsum(places["size"]) - places["size"]
    around = hashes.spans(begins, begins + places["size"]) + places["left"].astype(np.uint64)
    begin = places["at"] - places["left"]
    again = _repeats(_rows(places) | places["at"], around)
    yield _whole(places[again & (places["size"] >= length)])

    # Where a phrase has several surroundings, its suffixes are compared one by one.
    places, begins, begin = places[~again], begins[~again], begin[~again]
    phrases, at, count = np.unique(places["phrase"], return_inverse=True, return_counts=True)
    several = count[at] > 1
    places, begins, begin = places[several], begins[several], begin[several]
    sizes = np.clip(places["size"] - length + 1, 0, places["left"] + 1)
    starts, within = ranges(begins, sizes), ranges(np.zeros(len(sizes), np.int64), sizes)
    of, at = np.repeat(np.arange(len(places)), sizes), np.repeat(begin, sizes) + within
    order = _rows(places)[of] | at
    found = _repeats(order, hashes.spans(starts, starts + length))
    order, which = np.unique(order[found], return_index=True)
    of, at = of[found][which], at[found][which]
    first = np.flatnonzero(np.diff(order, prepend=-2) > 1)
    last = np.r_[first[1:], len(order)][: len(first)] - 1
    yield _spans(places[of[first]], at[first], at[last] + length)


def repeated_spans(docs: DataFrame, length: int = LENGTH, hot_places: int = HOT_PLACES) -> DataFrame:
    """(doc, tie, begin, end): bytes of ``docs(doc, tie, text)`` covered by ``length``-byte strings that also start earlier.

    Earlier means in a row with a smaller ``doc``, or with the same one and a smaller
    ``tie``, or in the same row at a smaller position. Rows with both in common must have
    equal texts, and count as one. Spans can overlap. Phrases with more than ``hot_places``
    places are searched without bringing these together; the result is the same.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "phrases")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    reach = length * 3 // 5

    def row(bucket: int, places: bytes, around: bytes = b"", spans: bytes = b"") -> dict:
        return {"bucket": bucket, "places": places, "around": around, "spans": spans}

    def phrases_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_chunks(batches):
            found, counts = np.unique(_phrases(data, offsets, length)[3], return_counts=True)
            ends = np.searchsorted(bucket_of(found, buckets), np.arange(buckets + 1))
            parts = [(k, found[s:e], counts[s:e]) for k, (s, e) in enumerate(zip(ends, ends[1:], strict=False)) if e > s]
            yield pa.RecordBatch.from_pylist([row(k, x.tobytes(), n.astype(np.uint32).tobytes()) for k, x, n in parts], _DEALT)

    def dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stores the phrases of a bucket that occur more than once, and those of them that are hot; counts the latter."""
        rows = [row for batch in batches for row in batch.to_pylist()]
        keys = np.frombuffer(b"".join(r["places"] for r in rows), np.uint64)
        counts = np.frombuffer(b"".join(r["around"] for r in rows), np.uint32).astype(np.int64)
        keys, counts = summed(keys, counts)
        save(folder, f"phrases-{rows[0]['bucket']}", keys[counts > 1])
        save(folder, f"hot-{rows[0]['bucket']}", keys[counts > hot_places])
        yield pa.RecordBatch.from_arrays([pa.array([int((counts > hot_places).sum())])], ["hot"])

    def known(phrases: np.ndarray, kind: str = "phrases") -> np.ndarray:
        wanted, at = np.unique(phrases, return_inverse=True)
        found, of = np.zeros(len(wanted), bool), bucket_of(wanted, buckets)
        for bucket in np.unique(of):
            s, e = np.searchsorted(of, [bucket, bucket + 1])
            stored = load(folder, f"{kind}-{bucket}")
            if len(stored):
                found[s:e] = stored[np.minimum(np.searchsorted(stored, wanted[s:e]), len(stored) - 1)] == wanted[s:e]
        return found[at]

    def around(starts: np.ndarray, texts: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(starts - reach, offsets[texts]), np.minimum(starts + length, offsets[texts + 1])

    def hot_strings(rows: pa.RecordBatch, hashes: RollingHash, starts: np.ndarray, texts: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The strings around hot phrases, each with its place. Two blocks can have some in common."""
        for k in range(0, len(starts), HOT_BLOCK):
            some, of = starts[k : k + HOT_BLOCK], texts[k : k + HOT_BLOCK]
            begins = _strings_around(some, *around(some, of, offsets), length)
            of = np.searchsorted(offsets, begins, side="right") - 1
            found = np.zeros(len(begins), _FIRST)
            found["string"], found["at"] = hashes.spans(begins, begins + length), begins - offsets[of]
            found["doc"], found["tie"] = (rows.column(c).to_numpy(zero_copy_only=False)[of] for c in range(2))
            yield found

    def strings_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            hashes, starts, texts, phrases = _phrases(data, offsets, length)
            hot = known(phrases, "hot")
            for found in hot_strings(rows, hashes, starts[hot], texts[hot], offsets):
                found = found[np.lexsort([found[name] for name in reversed(_FIRST.names)])]
                first = np.flatnonzero(np.r_[True, found["string"][1:] != found["string"][:-1]][: len(found)])
                columns = [pa.array(np.ascontiguousarray(found[name][first]).view(np.int64)) for name in _FIRST.names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(first, append=len(found)))], [*_FIRST.names, "places"])

    def store_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        bucket, rows = rows["bucket"][0].as_py(), rows.drop_columns("bucket").drop_null()
        firsts = np.zeros(len(rows), _FIRST)
        for name in _FIRST.names:
            firsts[name] = rows[name].to_numpy().view(_FIRST[name])
        save(folder, f"firsts-{bucket}", firsts[np.argsort(firsts["string"])])
        yield pa.RecordBatch.from_arrays([pa.array([len(firsts)])], ["strings"])

    def repeats_of_firsts(strings: np.ndarray) -> np.ndarray:
        """Spans of the strings that have their first place elsewhere."""
        strings = strings[np.argsort(strings["string"], kind="stable")]
        again, of = np.zeros(len(strings), bool), bucket_of(strings["string"], buckets)
        for bucket in np.unique(of):
            s, e = np.searchsorted(of, [bucket, bucket + 1])
            firsts = load(folder, f"firsts-{bucket}")
            if len(firsts):
                first = firsts[np.minimum(np.searchsorted(firsts["string"], strings["string"][s:e]), len(firsts) - 1)]
                again[s:e] = (first["string"] == strings["string"][s:e]) & (first != strings[s:e])
        places = strings[again]
        places = places[np.lexsort((places["at"], places["tie"], places["doc"]))]
        order = _rows(places) | places["at"]
        first = np.flatnonzero(np.diff(order, prepend=-2) > 1)
        last = np.r_[first[1:], len(order)][: len(first)] - 1
        return _spans(places[first], places["at"][first], places["at"][last] + length)

    def places_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            hashes, starts, texts, phrases = _phrases(data, offsets, length)
            keep = known(phrases)
            hot_spans = [np.zeros(0, _SPAN)]
            if any_hot:
                hot = known(phrases, "hot")
                hot_spans += map(repeats_of_firsts, hot_strings(rows, hashes, starts[hot], texts[hot], offsets))
                keep &= ~hot
            starts, texts = starts[keep], texts[keep]
            begins, ends = around(starts, texts, offsets)
            places = np.zeros(len(starts), _PLACE)
            places["phrase"], places["at"] = phrases[keep], starts - offsets[texts]
            places["doc"], places["tie"] = (rows.column(k).to_numpy(zero_copy_only=False)[texts] for k in range(2))
            places["left"], places["size"] = starts - begins, ends - begins
            # What repeats surroundings of the same chunk is answered here, and needn't be sent.
            again = _repeats(_rows(places) | places["at"], hashes.spans(begins, ends) + places["left"].astype(np.uint64))
            spans = np.concatenate([*hot_spans, _whole(places[again & (places["size"] >= length)])])
            places, begins = places[~again], begins[~again]
            by = np.argsort(places["phrase"], kind="stable")
            places, begins = places[by], begins[by]
            edges = np.searchsorted(bucket_of(places["phrase"], buckets), np.arange(buckets + 1))
            out = [row(int(offsets[-1]) % buckets, b"", b"", spans.tobytes())]
            for k, (s, e) in enumerate(zip(edges, edges[1:], strict=False)):
                if e > s:
                    out.append(row(k, places[s:e].tobytes(), data[ranges(begins[s:e], places["size"][s:e])].tobytes()))
            yield pa.RecordBatch.from_pylist(out, _DEALT)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, around = [], []
        for part in (row for batch in batches for row in batch.to_pylist()):
            if part["spans"]:
                yield of_spans(np.frombuffer(part["spans"], _SPAN))
            places.append(np.frombuffer(part["places"], _PLACE))
            around.append(np.frombuffer(part["around"], np.uint8))
        places, around = (np.concatenate(x) if x else x for x in (places, around))
        if not len(places):
            return
        begins = np.cumsum(places["size"]) - places["size"]
        by = np.argsort(places["phrase"], kind="stable")
        places, begins = places[by], begins[by]
        # Blocks end where a phrase does.
        ends = np.flatnonzero(np.r_[places["phrase"][1:] != places["phrase"][:-1], True]) + 1
        sizes = np.cumsum(places["size"])
        first = 0
        while first < len(places):
            full = sizes[first] - places["size"][first] + BLOCK
            fit = ends[(ends > first) & (sizes[ends - 1] <= full)]
            last = int(fit[-1] if len(fit) else ends[np.searchsorted(ends, first, side="right")])
            some = places[first:last]
            yield from map(of_spans, _compare(some, around[ranges(begins[first:last], some["size"])], length))
            first = last

    def of_spans(spans: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(spans[c])) for c in _SPAN.names], [*_SPAN.names])

    dealt = "bucket int, places binary, around binary, spans binary"
    texts = docs.select("doc", "tie", "text")
    every = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"), *(F.lit(b"").alias(c) for c in _DEALT.names[1:]))
    found = texts.mapInArrow(phrases_of_texts, dealt).union(every).repartitionById(buckets, F.col("bucket"))
    any_hot = found.mapInArrow(dictionary, "hot long").agg(F.sum("hot")).first()[0] > 0
    if any_hot:
        strings = texts.mapInArrow(strings_of_texts, "string long, doc long, tie long, at long, places long")
        firsts = strings.groupBy("string").agg(F.min(F.struct("doc", "tie", "at")).alias("first"), F.sum("places").alias("places"))
        bucket = F.shiftright(F.shiftrightunsigned("string", 32) * buckets, 32).cast("int").alias("bucket")
        firsts = firsts.where("places > 1").select(bucket, "string", "first.*")
        firsts = firsts.union(every.select("bucket", *(F.lit(None).cast("long") for _ in _FIRST.names)))
        firsts.repartitionById(buckets, F.col("bucket")).mapInArrow(store_firsts, "strings long").agg(F.sum("strings")).collect()
    sent = texts.mapInArrow(places_of_texts, dealt).repartitionById(buckets, F.col("bucket"))
    return sent.mapInArrow(compared, "doc long, tie long, begin long, end long")


def without_repeats(docs: DataFrame, length: int = LENGTH, hot_places: int = HOT_PLACES) -> DataFrame:
    """What is left of each row of ``docs(doc_id, text)`` once repeated strings are removed.

    A byte is removed if a string of ``length`` bytes that covers it also starts earlier,
    in the text of an earlier row or before it in the same text; all strings are judged
    on the texts as they came. Rows are in the order of doc_id, those without one first,
    and rows that share a doc_id, or have none, in that of a hash of their texts. Returns doc_id, n_bytes, n_removed, n_spans (the runs of
    removed bytes), kept_sha256 and kept, the remaining bytes, which can begin or end
    within a character. A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, copy, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, runs = (text or "").encode(), []
                if copy and len(data) >= length:
                    spans = [{"begin": 0, "end": len(data)}]
                for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
                    if runs and begin <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([begin, end])
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept = b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2], strict=True))
                out.append((doc_id, len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc")
    rows = docs.select(doc, F.xxhash64("doc_id", "text").alias("tie"), "doc_id", "text")
    found = repeated_spans(rows, length, hot_places).groupBy("doc", "tie").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    # Of rows equal in id and text, all but one repeat that one as a whole.
    equal = rows.groupBy("doc", "tie").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"), F.count("*").alias("n"))
    each = equal.join(found, ["doc", "tie"], "left").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    return each.select("doc_id", "text", F.col("copy") > 0, "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
