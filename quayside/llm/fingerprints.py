"""Document fingerprints from prefix hashes.

The prefix hashes of a text are the running sums of a polynomial in its characters,
modulo a prime. The difference of two sums identifies the span between them, so any
two spans, of one text or of two, are compared in one step, and the longest stretch
that two positions have in common is found by binary search.

A fingerprint keeps the hashes of a text's beginnings and ends at set lengths, at most
about 19 % apart from eight characters on. That is enough to find by the same search how
far two texts agree from the front and from the back without having either text.

It also keeps hashes of stretches from the whole text. They begin where the hash of the
next characters is the smallest nearby, so equal passages are cut alike wherever they
stand, and an edit changes only the stretches around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
_BASES = (1_103_515_245, 741_103_597)

# Lengths of the beginnings and ends that a fingerprint keeps.
LENGTHS = np.unique(np.r_[1:8, np.round(8 * 2 ** (np.arange(120) / 4)).astype(np.int64)])

GRAM = 6  # characters under the hash that begins a stretch
NEAR = 8  # places to each side among which that hash is the smallest
STRETCHES = 512  # kept in a fingerprint unless told otherwise: those with the smallest hashes
_STRETCH = np.dtype([("hash", ">u4"), ("chars", ">u4")])


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def _table(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(size - 1, (1 << 17) - 1).bit_length())[:size]


class PrefixHashes:
    """Modular prefix hashes of a text's code points under two bases."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.sums = np.zeros((2, self.length + 1), np.uint64)
        for base, sums in zip(_BASES, self.sums, strict=True):
            np.cumsum(codes * _table(base, self.length) % np.uint64(PRIME), out=sums[1:])
            sums %= np.uint64(PRIME)

    def spans(self, starts, stops) -> np.ndarray:
        """A 62-bit hash of each span; equal spans have equal hashes wherever they stand."""
        found = []
        for base, sums in zip(_BASES, self.sums, strict=True):
            back = _table(pow(base, -1, PRIME), self.length + 1)
            found.append((sums[stops] + np.uint64(PRIME) - sums[starts]) % np.uint64(PRIME) * back[starts] % np.uint64(PRIME))
        return found[0] << np.uint64(31) | found[1]

    def stretches(self) -> np.ndarray:
        """The stretches of the text in the order of their hashes, and how many characters each covers.

        A stretch that occurs again gets another hash each time. So two texts share as many
        of these hashes as they share stretches, and no stretch outweighs the others.
        """
        count = max(self.length - GRAM + 1, 0)
        back = _table(pow(_BASES[0], -1, PRIME), self.length + 1)
        grams = (self.sums[0, GRAM:] + np.uint64(PRIME) - self.sums[0, :count]) % np.uint64(PRIME) * back[:count] % np.uint64(PRIME)
        # Spread out, as the order of the hashes would otherwise follow that of the characters.
        grams = grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        least = np.pad(grams, NEAR, constant_values=np.uint64(1 << 32))
        for step in (1, 2, 4, 8, 2 * NEAR + 1 - 16):  # up to 2 * NEAR + 1 neighbours
            least = np.minimum(least[:-step], least[step:])
        least = grams == least
        least[1:] &= grams[1:] != grams[:-1]  # a run of one character is one stretch
        starts = np.union1d([0], np.flatnonzero(least)) if self.length else np.zeros(0, np.int64)
        stops = np.append(starts[1:], self.length)[: len(starts)]
        hashes = self.spans(starts, stops)
        order = np.argsort(hashes)
        new = np.r_[True, np.diff(hashes[order]) > 0][: len(order)]
        again = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        hashes[order] += again.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        hashes, at = np.unique(hashes, return_inverse=True)
        found = np.zeros(len(hashes), _STRETCH)
        found["hash"], found["chars"] = hashes, np.bincount(at, stops - starts, len(hashes))
        return found

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``other_start`` on."""
        same, more = 0, min(self.length - start, other.length - other_start) + 1
        while more - same > 1:
            half = (same + more) // 2
            if self.spans(start, start + half) == other.spans(other_start, other_start + half):
                same = half
            else:
                more = half
        return same


class Fingerprint:
    """Length, hash of the whole text, and hashes of its beginnings and ends at LENGTHS and of its stretches.

    ``stretches`` limits how many stretches are kept; None keeps all. Working one out takes
    about 90 bytes of memory a character.
    """

    def __init__(self, text: str, stretches: int | None = STRETCHES):
        hashes = PrefixHashes(text)
        self.length = hashes.length
        lengths = LENGTHS[: np.searchsorted(LENGTHS, self.length, side="right")]
        starts = np.concatenate([[0], np.zeros_like(lengths), self.length - lengths])
        stops = np.concatenate([[self.length], lengths, np.full_like(lengths, self.length)])
        found = hashes.spans(starts, stops)
        self.whole = int(found[0])
        self.parts = (found[1:] % np.uint64(4_294_967_291)).astype(">u4").reshape(2, -1)
        self.stretches = hashes.stretches()[:stretches]

    def __str__(self) -> str:
        return f"{self.length:08x}{self.whole:016x}{self.parts.tobytes().hex()}{self.stretches.tobytes().hex()}"

    @classmethod
    def parse(cls, written: str) -> Fingerprint:
        self = cls.__new__(cls)
        self.length, self.whole = int(written[:8], 16), int(written[8:24], 16)
        kept, ends = bytes.fromhex(written[24:]), 8 * int(np.searchsorted(LENGTHS, self.length, side="right"))
        self.parts = np.frombuffer(kept[:ends], ">u4").reshape(2, -1)
        self.stretches = np.frombuffer(kept[ends:], _STRETCH)
        return self

    def _shared(self, other: Fingerprint) -> float:
        """How many characters the stretches of both texts have in common."""
        mine, others = self.stretches, other.stretches
        hashes = np.union1d(mine["hash"], others["hash"])
        # All stretches of a text cover it. If those kept don't, it has more beyond the last of their hashes.
        full = [x.stretches["hash"][-1] for x in (self, other) if x.stretches["chars"].sum() < x.length]
        hashes = hashes[hashes <= min(full)] if full else hashes
        chars = np.zeros((2, len(hashes)), np.int64)
        for row, kept in zip(chars, (mine, others), strict=True):
            kept = kept[: np.searchsorted(kept["hash"], hashes[-1], side="right")] if len(hashes) else kept[:0]
            row[np.searchsorted(hashes, kept["hash"])] = kept["chars"]
        if not full:
            return int(chars.min(axis=0).sum())
        return chars.min(axis=0).sum() / max(chars.sum(), 1) * (self.length + other.length)

    def likeness(self, other: Fingerprint) -> float:
        """The part of the longer text that both have in common.

        1 for equal texts, two empty ones included. It is taken from the stretches that
        both have, or from the common front and back where that is more. What an edit
        leaves of the stretch around it doesn't count, so the value is rather too low
        than too high. If a fingerprint doesn't keep all stretches of its text, it is an
        estimate, whose error falls with the square root of the number kept.
        """
        if (self.length, self.whole) == (other.length, other.whole):
            return 1.0
        common = 0
        for mine, others in zip(self.parts, other.parts, strict=True):
            same, more = 0, min(len(mine), len(others)) + 1
            while more - same > 1:
                half = (same + more) // 2
                same, more = (half, more) if mine[half - 1] == others[half - 1] else (same, half)
            common += int(LENGTHS[same - 1]) if same else 0
        common = max(common, self._shared(other))
        return float(min(common, self.length, other.length) / max(self.length, other.length))


def _in_order(docs: DataFrame) -> DataFrame:
    """(doc_id, text, again) in ranges of doc_id, each sorted and followed by the next range's first row.

    Rows without a doc_id come first. The row after the last is the first of all. Rows that
    stand in a second place have ``again`` set. Every text is shuffled once.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    steps = [k / count for k in range(1, count)] or [0.5]
    cuts = docs.agg(F.percentile_approx("doc_id", steps, 100 * count)).first()[0] or []
    cuts = sorted(set(cuts))[: count - 1]
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= key)) if cuts else F.lit(0)
    rows = docs.select("doc_id", "text", key.alias("key"), part.alias("part"))
    firsts = dict(sorted(rows.groupBy("part").agg(F.min("key")).collect()))  # a row for each range
    used = list(firsts)
    before = [0] * count
    for k, number in enumerate(used):
        before[number] = used[k - 1]
    own = F.struct("part", F.lit(False).alias("again"))
    second = F.struct(F.get(F.array(*map(F.lit, before)), F.col("part")).alias("part"), F.lit(True).alias("again"))
    places = F.when(F.col("key").isin(list(firsts.values())), F.array(own, second)).otherwise(F.array(own))
    return (
        rows.select("doc_id", "text", "key", F.explode(places).alias("place"))
        .select("doc_id", "text", "key", "place.*")
        .repartitionById(count, F.col("part"))
        .sortWithinPartitions("again", "key", "text")
        .select("doc_id", "text", "again")
    )


def edited_likeness(docs: DataFrame, stretches: int | None = STRETCHES) -> DataFrame:
    """Fingerprints of all texts, and how they take a large edit and tell neighbours apart.

    The edited text has the last half of a text's characters replaced by as many from
    the beginning of the next document's, in the order of doc_id (after the last comes
    the first). Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next: the likeness of the text's
    fingerprint to the edited text's and to the next document's. A null text counts
    as empty. Rows that share a doc_id follow each other in the order of their texts.
    With ``stretches`` None, the fingerprints keep all stretches and the likeness is no estimate.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, again in zip(*batch.columns, strict=True):
                text = text.as_py() or ""
                print_ = Fingerprint(text, stretches)
                if held:
                    own_id, own_text, own_print = held
                    kept, cut = len(own_text) - len(own_text) // 2, len(own_text) // 2
                    edited = own_text[:kept] + text[:cut]
                    other = Fingerprint(edited, stretches)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    near = own_print.likeness(other), own_print.likeness(print_)
                    out.append((own_id.as_py(), len(own_text), digest, str(own_print), str(other), *near))
                held = None if again.as_py() else (doc_id, text, print_)
                if held is None:
                    break
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return _in_order(docs).mapInArrow(
        of_batches,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
