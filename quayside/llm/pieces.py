"""SentencePiece encoding of byte-pair vocabularies with a suffix array.

The different words of a batch are joined into one text and its suffixes sorted, so
that all places where a vocabulary piece occurs stand next to each other: two binary
searches for each piece find every one of its occurrences at once. The occurrences
are edges between positions, and the encoding is a path over them, built up in the
order of positions.

Byte-pair merging picks exactly one such path, and a path is the right one if and
only if merging would leave each two neighbouring pieces as they are. So a position's
last piece is the edge that fits the last piece at the edge's start.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from quayside.llm.text_arrays import ranges

SPACE = "▁"
BATCH_CHARACTERS = 1 << 20
# New words are encoded in parts, whose occurrences of pieces take some 200 bytes a character.
PART_CHARACTERS = 1 << 18
# What a worker remembers of earlier batches; beyond that it starts afresh.
KNOWN_WORDS = 200_000
KNOWN_PAIRS = 200_000
RECENT_PAIRS = 1 << 20


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number



class Vocabulary:
    """A SentencePiece byte-pair model whose pieces hold spaces only in front.

    Characters that no piece has are encoded as their UTF-8 bytes.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(k)[1:-1], 16): k for k in ids if model.is_byte(k)}
        plain = [k for k in ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        self.ids = {model.id_to_piece(k): k for k in plain}
        self.scores = {piece: model.get_score(k) for piece, k in self.ids.items()}
        self.longest = max(map(len, self.ids))
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids):
            raise ValueError("the model has pieces that reach across words")
        self.order = sorted(self.ids)
        self.number = np.array([self.ids[piece] for piece in self.order], np.int64)
        self.length = np.array([len(piece) for piece in self.order], np.int64)
        self.codes = np.zeros((len(self.order), self.longest), np.uint32)
        for k, piece in enumerate(self.order):
            self.codes[k, : len(piece)] = [*map(ord, piece)]
        self.text = {k: piece for piece, k in self.ids.items()}
        decoded = [b""] * len(ids)
        for piece, k in self.ids.items():
            decoded[k] = piece.replace(SPACE, " ").encode()
        for byte, k in self.bytes.items():
            decoded[k] = bytes([byte])
        self._decoded = np.frombuffer(b"".join(decoded), np.uint8)
        self._decoded_size = np.array([*map(len, decoded)], np.int64)
        self._decoded_begin = np.cumsum(self._decoded_size) - self._decoded_size
        self._fits: dict[int, bool] = {}
        self._recent = np.full((2, RECENT_PAIRS), -1, np.int64)
        self._forget()

    def _forget(self) -> None:
        """Drops the encodings of words seen so far, which are kept for the next batches."""
        self._numbers, self._ids, self._sizes = _Numbers(), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _merged(self, text: str) -> list[str]:
        """What merging the best pair, again and again, makes of a short text."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if best == -np.inf:
                break
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]
        return parts

    def _fit(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Whether merging leaves each piece as it is behind the one before (-1: none)."""
        pairs = (before + 1) << 32 | pieces
        places = (pairs * 0x9E3779B97F4A7C1 >> 20) % RECENT_PAIRS
        known, fits = self._recent
        new = np.flatnonzero(known[places] != pairs)
        found = fits[places] == 1
        if len(self._fits) > KNOWN_PAIRS:
            self._fits.clear()
        for k, pair in zip(new.tolist(), pairs[new].tolist(), strict=True):
            if pair not in self._fits:
                parts = [self.text[k] for k in ((pair >> 32) - 1, pair & 0xFFFFFFFF) if k >= 0]
                self._fits[pair] = self._merged("".join(parts)) == parts
            found[k] = self._fits[pair]
        known[places[new]], fits[places[new]] = pairs[new], found[new]
        return found

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece at every place in a text of code points."""
        # The first characters of each suffix, as few numbers as hold them; 0 stands for the text's end.
        if not len(codes):
            return np.zeros((3, 0), np.int64)
        alphabet, letters = np.unique(codes, return_inverse=True)
        bits = int(len(alphabet)).bit_length()
        each = 63 // bits
        packed = np.zeros(len(codes) + self.longest + each, np.int64)
        packed[: len(codes)] = letters + 1
        letters, packed = packed, np.zeros(len(packed) - each, np.int64)
        for k in range(each):
            packed = packed << bits | letters[k : k + len(packed)]
        keys = [packed[k : k + len(codes)] for k in range(0, self.longest, each)]
        suffixes = np.lexsort(keys[::-1])
        keys = [key[suffixes] for key in keys]

        # The pieces in the same form; those with a character that the text lacks can't occur.
        letters = np.minimum(np.searchsorted(alphabet, self.codes), len(alphabet) - 1)
        lacking = (alphabet[letters] != self.codes) & (self.codes > 0)
        here = np.flatnonzero(~lacking.any(axis=1))
        letters = np.where(self.codes[here] > 0, letters[here] + 1, 0)
        letters = np.pad(letters, ((0, 0), (0, each * len(keys) - self.longest)))
        heads = np.zeros((len(keys), len(here)), np.int64)
        for k in range(letters.shape[1]):
            heads[k // each] = heads[k // each] << bits | letters[:, k]
        open_bits = bits * np.clip(each * np.arange(1, len(keys) + 1)[:, None] - self.length[here], 0, each)
        tops = heads | (1 << open_bits) - 1
        begin, end = np.searchsorted(keys[0], heads[0]), np.searchsorted(keys[0], tops[0], side="right")
        for at in np.flatnonzero((self.length[here] > each) & (begin < end)).tolist():
            first, last = int(begin[at]), int(end[at])
            for key, head, top in zip(keys[1:], heads[1:, at], tops[1:, at], strict=True):
                same = key[first:last]
                first, last = first + int(np.searchsorted(same, head)), first + int(np.searchsorted(same, top, side="right"))
            begin[at], end[at] = first, last
        count = end - begin
        which = np.repeat(np.arange(len(count)), count)
        starts = suffixes[ranges(begin, count)]
        which = here[which]
        return starts, starts + self.length[which], self.number[which]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words behind each other, and how many each word has."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(word) for word in words], np.int64)
        begins = np.cumsum(sizes) - sizes
        word_of = np.repeat(np.arange(len(words)), sizes)
        starts, ends, ids = self.occurrences(codes)
        inside = word_of[starts] == word_of[ends - 1]
        starts, ends, ids = starts[inside], ends[inside], ids[inside]
        # A character without a piece is an edge of its own, with an id below -1.
        lone = np.ones(len(codes), bool)
        lone[starts[ends - starts == 1]] = False
        lone = np.flatnonzero(lone)
        starts, ends = np.concatenate([starts, lone]), np.concatenate([ends, lone + 1])
        ids = np.concatenate([ids, -2 - codes[lone].astype(np.int64)])

        # All words are relaxed at once, by the distance of the edges' ends from the words' starts.
        distance = ends - begins[word_of[starts]]
        distance = distance.astype(np.min_scalar_type(sizes.max(initial=0) + 1))
        order = np.argsort(distance, kind="stable")
        starts, ends, ids = starts[order], ends[order], ids[order]
        last = np.full(len(codes) + 1, -1, np.int64)  # the piece that ends before each position
        origin = np.full(len(codes) + 1, -1, np.int64)
        steps = np.searchsorted(distance[order], np.arange(1, sizes.max(initial=0) + 2))
        for k, step in zip(steps, steps[1:], strict=False):
            s, e, piece = starts[k:step], ends[k:step], ids[k:step]
            first = s == begins[word_of[s]]
            before = np.where(first, -1, last[s])
            fits = (piece < -1) | (before < -1)
            unsure = np.flatnonzero(~fits | (piece >= 0))
            alone = np.where(before[unsure] < -1, -1, before[unsure])
            check = piece[unsure] >= 0
            fits[unsure[check]] = self._fit(alone[check], piece[unsure[check]])
            last[e[fits]], origin[e[fits]] = piece[fits], s[fits]

        # Back along the paths, from the words' ends.
        at, word, found = begins + sizes, np.arange(len(words)), []
        while True:
            going = at > begins[word]
            at, word = at[going], word[going]
            if not len(at):
                break
            found.append((word, at, last[at]))
            at = origin[at]
        if not found:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        word, at, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((at, word))
        word, ids = word[order], ids[order]
        if (ids < 0).any():
            parts = [[k] if k >= 0 else [self.bytes[b] for b in chr(-2 - k).encode()] for k in ids.tolist()]
            word = np.repeat(word, [len(part) for part in parts])
            ids = np.array([k for part in parts for k in part], np.int64)
        return ids, np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind each other, and where each text's begin and end."""
        if len(self._numbers) > KNOWN_WORDS:
            self._forget()
        known, numbers = len(self._numbers), self._numbers
        said, counts = [], []
        for text in texts:
            words = _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []
            said += map(numbers.__getitem__, words)
            counts.append(len(words))
        words = list(islice(numbers, known, None))
        parts = [self.encode_words(words[s:e]) for s, e in _parts_of(np.array([*map(len, words)], np.int64), PART_CHARACTERS)]
        ids, sizes = (np.concatenate([old, *new]) for old, new in zip((self._ids, self._sizes), zip(*parts) if parts else ((), ())))
        self._ids, self._sizes = ids, sizes
        said = np.array(said, np.int64)
        begins = np.cumsum(sizes) - sizes
        each = sizes[said]
        ends = np.cumsum(each)
        return ids[ranges(begins[said], each)], np.r_[0, ends][np.r_[0, np.cumsum(counts)]] if len(ends) else np.zeros(len(texts) + 1, np.int64)

    def decode_bytes(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes that all ids stand for, and where each id's begin and end."""
        sizes = self._decoded_size[ids]
        return self._decoded[ranges(self._decoded_begin[ids], sizes)].tobytes(), np.r_[0, np.cumsum(sizes)]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text that ids stand for, without the space that encoding puts in front."""
        return self.decode_bytes(np.asarray(ids, np.int64))[0].decode(errors="replace").removeprefix(" ")


# Words with the spaces before them; a new line is a word of its own.
_WORDS = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")


@lru_cache(maxsize=2)
def _vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-pair model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _parts_of(sizes: np.ndarray, characters: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts with ``characters`` at most, or one longer text."""
    ends, begin = np.cumsum(sizes), 0
    while begin < len(sizes):
        fit = int(np.searchsorted(ends, ends[begin] - sizes[begin] + characters, side="right"))
        yield begin, max(fit, begin + 1)
        begin = max(fit, begin + 1)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``ids``, the pieces of ``text``, ``n_ids``, their number, and ``restored``.

    ``restored`` tells whether decoding the ids gives exactly the text back, as it does
    unless the text has the character that stands for a space in pieces. ``model_file``
    is read by each worker and must be there on all of them. Null texts have nulls in all
    three, empty texts no ids. Columns that already have these names are replaced.
    """
    rows = docs.drop("ids", "n_ids", "restored")
    added = {"ids": "array<int>", "n_ids": "int", "restored": "boolean"}
    schema = rows.selectExpr("*", *(f"cast(null AS {kind}) AS {name}" for name, kind in added.items())).schema
    names = [*rows.columns, *added]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_file)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            sizes = pa.compute.utf8_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
            for begin, end in _parts_of(sizes, BATCH_CHARACTERS):
                part = texts.slice(begin, end - begin).to_pylist()
                ids, ends = vocabulary.encode([text or "" for text in part])
                data, places = vocabulary.decode_bytes(ids)
                places = places[ends].tolist()
                same = [data[s + 1 : e] == (text or "").encode() for text, s, e in zip(part, places, places[1:], strict=False)]
                missing = pa.array([text is None for text in part])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                columns = [lists, pa.array(np.diff(ends), pa.int32()), pa.array(same, pa.bool_())]
                columns = [pa.compute.if_else(missing, pa.scalar(None, x.type), x) for x in columns]
                yield pa.RecordBatch.from_arrays([*batch.slice(begin, end - begin).columns, *columns], names)

    return rows.mapInArrow(of_batches, schema)


def decode_documents(docs: DataFrame, model_file: str, column: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``ids`` stand for in ``column``; null where they are null."""
    rows = docs.drop(column)
    schema = rows.selectExpr("*", f"cast(null AS string) AS `{column}`").schema
    names = [*rows.columns, column]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_file)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [None if x.as_py() is None else vocabulary.decode(x.as_py()) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return rows.mapInArrow(of_batches, schema)
