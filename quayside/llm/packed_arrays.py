"""Integers in little space: columns on their way through a shuffle, and stored tables of keys.

What tasks deal out to buckets is sorted by key, so the steps between keys are small. Their
bytes lie apart by weight, zeros next to zeros, and are compressed.

A stored table finds the numbers of a key without being read as a whole. Its keys are spread
evenly over slots, so that a key's slot stands for its upper bits and only the lower ones are
kept. Rows of numbers, most of which are alike, are kept once and named by short codes. Workers
map the files into memory, so all tasks of a machine share one copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs

KEYS_OF_SLOT = 8
DEALT = "bucket int, columns int, rows long, data binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("columns", pa.int32()), ("rows", pa.int64()), ("data", pa.binary())])


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places where it stands."""
    sizes = np.bincount(buckets.astype(np.int64))
    order = np.argsort(buckets.astype(np.min_scalar_type(len(sizes))), kind="stable")  # small types sort fastest
    ends = np.cumsum(sizes)
    for bucket in np.flatnonzero(sizes).tolist():
        yield bucket, order[ends[bucket] - sizes[bucket] : ends[bucket]]


def deal(buckets: np.ndarray, keys: np.ndarray, *numbers: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket with its part of the columns; ``keys`` ascend."""
    rows = []
    for bucket, at in by_bucket(buckets):
        part = np.stack([x[at].astype(np.uint64) for x in (keys, *numbers)])
        part[0] = np.diff(part[0], prepend=np.uint64(0))
        planes = part.view(np.uint8).reshape(*part.shape, 8).transpose(0, 2, 1)
        data = pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)
        rows.append({"bucket": bucket, "columns": len(part), "rows": len(at), "data": data})
    return pa.RecordBatch.from_pylist(rows, _ARROW)


def gathered(batches: Iterator[pa.RecordBatch], columns: int) -> tuple[int, np.ndarray]:
    """The bucket that a task has got and its columns, joined; those that a part lacks are zero."""
    parts = [np.zeros((columns, 0), np.uint64)]
    for row in (row for batch in batches for row in batch.to_pylist()):
        bucket, shape = row["bucket"], (row["columns"], row["rows"])
        if row["rows"]:
            planes = pa.decompress(row["data"], 8 * shape[0] * shape[1], codec="zstd")
            planes = np.frombuffer(planes, np.uint8).reshape(shape[0], 8, shape[1]).transpose(0, 2, 1)
            part = np.zeros((columns, shape[1]), np.uint64)
            part[: shape[0]] = np.ascontiguousarray(planes).view(np.uint64)[..., 0]
            np.cumsum(part[0], out=part[0])
            parts.append(part)
    return bucket, np.concatenate(parts, axis=1)


def save_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Writes arrays to one file, first under a name of its own, so that a task that is run twice leaves one whole file."""
    columns = [pa.LargeListArray.from_arrays(pa.array([0, x.size], pa.int64()), pa.array(x.ravel())) for x in arrays.values()]
    batch = pa.RecordBatch.from_arrays(columns, list(arrays))
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    own = f"{path}/{uuid.uuid4().hex}"
    with system.open_output_stream(own) as out, pa.ipc.new_file(out, batch.schema) as file:
        file.write_batch(batch)
    system.move(own, f"{path}/{name}.arrow")


@lru_cache(maxsize=16384)
def load_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """Stored arrays, mapped into memory; from a store without local paths they are read instead."""
    system, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}.arrow"
    local = isinstance(system, fs.LocalFileSystem)
    with pa.memory_map(path) if local else system.open_input_file(path) as stored:
        batch = pa.ipc.open_file(stored).get_batch(0)
    return {name: column.values.to_numpy() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def coded(name: str, numbers: np.ndarray) -> dict[str, np.ndarray]:
    """Rows of numbers as the different ones and a code for each row."""
    codes, most = np.zeros(len(numbers), np.int64), 1
    for column in numbers.T:
        values = int(column.max(initial=0)) + 1
        if most * values >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
            most = len(codes)
        codes, most = codes * values + column, most * values
    _, first, codes = np.unique(codes, return_index=True, return_inverse=True)
    return {f"{name}-rows": numbers[first].astype(np.int64), f"{name}-codes": codes.astype(np.min_scalar_type(len(first)))}


def decoded(arrays: dict[str, np.ndarray], name: str, places: np.ndarray, width: int) -> np.ndarray:
    """Rows of numbers by their places."""
    return arrays[f"{name}-rows"].reshape(-1, width)[arrays[f"{name}-codes"][places]]


def _spread(keys: np.ndarray, bits: int) -> np.ndarray:
    """Spreads keys below ``2**bits`` evenly over that range; no two fall together."""
    most = np.uint64((1 << bits) - 1)
    for factor in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93):
        keys = keys * np.uint64(factor) & most
        keys ^= keys >> np.uint64(bits // 2 + 1)
    return keys


def key_table(name: str, keys: np.ndarray, bits: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Arrays that hold different keys below ``2**bits``, and the order in which they hold them."""
    keys = _spread(keys, bits)
    order = np.argsort(keys)
    keys = keys[order]
    upper = min(max((len(keys) // KEYS_OF_SLOT).bit_length(), 1), bits)
    lower = bits - upper
    starts = np.searchsorted(keys >> np.uint64(lower), np.arange((1 << upper) + 1, dtype=np.uint64))
    kept = (keys & np.uint64((1 << lower) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-lower // 8)]
    kept = np.r_[kept.ravel(), np.zeros(8, np.uint8)]  # so that eight bytes can be read from each key on
    return {f"{name}-starts": starts.astype(np.min_scalar_type(len(keys))), f"{name}-keys": kept}, order


def places_of(arrays: dict[str, np.ndarray], name: str, keys: np.ndarray, bits: int) -> np.ndarray:
    """Where a table holds each of the keys, -1 for those that it lacks."""
    starts, kept = arrays[f"{name}-starts"], arrays[f"{name}-keys"]
    lower = bits - (len(starts) - 2).bit_length()
    size = -(-lower // 8)
    count = (len(kept) - 8) // size
    if not count:
        return np.full(len(keys), -1)
    most = np.uint64((1 << lower) - 1)
    known = np.ndarray(count, "<u8", kept, strides=(size,))
    keys = _spread(keys, bits)
    slots = (keys >> np.uint64(lower)).astype(np.int64)
    keys &= most
    places, ends = starts[slots].astype(np.int64), starts[slots + 1].astype(np.int64)
    for step in 1 << np.arange(int((ends - places).max(initial=0)).bit_length())[::-1]:
        smaller = known[np.minimum(places + (step - 1), count - 1)] & most < keys
        places += step * (smaller & (places + step <= ends))
    same = known[np.minimum(places, count - 1)] & most == keys
    return np.where(same & (places < ends), places, -1)
