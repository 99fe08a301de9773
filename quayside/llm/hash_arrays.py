"""Sorted arrays of 64-bit hashes in a folder that all workers see.

Jobs that look up hashes of what other tasks have found deal the range of hashes out
to buckets, and store a sorted array for each. Workers map the files into memory, so
all tasks of a machine share one copy, of which only the parts in use are loaded.
"""

from __future__ import annotations

import io
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from quayside.session import work_folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The URI of a new folder in the session's shared checkpoint folder."""
    folder = work_folder(spark, purpose)
    return folder if "://" in folder else "file://" + folder.removeprefix("file:")


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets of equal ranges of keys, in the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def summed(keys: np.ndarray, sums: np.ndarray, *kept: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sums of their rows and any of their values of ``kept``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    sums = np.add.reduceat(sums[order], first, axis=0) if len(keys) else sums
    return keys[first], sums, *(x[order[first]] for x in kept)


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Writes an array under a name of its own first, so that a task that is run twice leaves one whole file."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    own = f"{path}/{uuid.uuid4().hex}"
    with system.open_output_stream(own) as out:
        np.save(out, array)
    system.move(own, f"{path}/{name}.npy")


@lru_cache(maxsize=4096)
def load(folder: str, name: str) -> np.ndarray:
    """A stored array, mapped into memory; from a store without local paths it is read instead."""
    system, path = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with system.open_input_stream(f"{path}/{name}.npy") as stored:
        return np.load(io.BytesIO(stored.read()))
