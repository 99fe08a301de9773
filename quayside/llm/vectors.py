"""Tables of vectors as matrices, dealt into groups so that each pair of groups fits one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numbers that one side of a pair of groups may hold: 32 MB in double precision.
GROUP_NUMBERS = 1 << 22
# Small tables are dealt into as many groups, so that more than one task works on them.
LEAST_GROUPS = 8


def is_complete(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(F.forall(vector, number), F.lit(False))


def group_count(rows: DataFrame, vector: str, numbers: int = GROUP_NUMBERS, least: int = LEAST_GROUPS) -> int:
    """How many groups keep each below ``numbers`` components; every row is read for it."""
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size(vector)).alias("width")).first()
    return max(least, -(-size["rows"] * max(size["width"] or 1, 1) // numbers))


def dealt(row: str, groups: int) -> Column:
    """The group of a row, by the hash of its number, so that groups are of about one size."""
    return F.pmod(F.xxhash64(row), F.lit(groups)).cast("int")


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as the rows of a double-precision matrix; shorter ones are filled up with zeros."""
    lists = vectors.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], vectors.type)
    sizes = np.diff(lists.offsets.to_numpy())
    numbers = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return numbers.reshape(len(sizes), width)
    filled = np.zeros((len(sizes), width))
    filled[np.arange(width) < sizes[:, None]] = numbers
    return filled


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    widen = lambda m: m if m.shape[1] == width else np.pad(m, ((0, 0), (0, width - m.shape[1])))
    return widen(a), widen(b)
