"""An interpolated modified Kneser-Ney model of two or three words.

Tasks count words by 64-bit hashes, and Spark brings equal ones together by dealing them out
to buckets. There words get numbers, small ones for frequent words. Pairs and triples are made
of these numbers, which take far less room than hashes, both in shuffles and in the model.

The counts end up in one folder that all workers see, in a few files for each bucket, which
workers map into memory.

Pairs lie in the bucket of their first word, and triples in one that their first two words
tell. Those of words that are so frequent that a bucket would grow too large are dealt out by
their last word too, so that no task has to hold all of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.hash_arrays import bucket_of, new_folder, summed
from quayside.llm.packed_arrays import DEALT, by_bucket, coded, deal, decoded, gathered, key_table, load_arrays, places_of, save_arrays
from quayside.llm.text_arrays import LOWER_ASCII, RollingHash, mix, text_chunks, word_spans

END, BEGIN = np.uint64(0x454E44), np.uint64(0x424547494E)  # no word's hash but by chance
FLUSH_ROWS = 2_000_000


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text followed by END; the token before each; ends of the texts."""
    data = LOWER_ASCII[data]
    starts, stops, texts = word_spans(data, offsets)
    count = len(offsets) - 1
    ends = np.cumsum(np.bincount(texts, minlength=count) + 1)
    tokens = np.full(len(starts) + count, END, np.uint64)
    tokens[np.arange(len(starts)) + texts] = RollingHash(data).spans(starts, stops)
    before = np.concatenate([[BEGIN], tokens[:-1]])
    before[before == END] = BEGIN
    return tokens, before, ends


# Numbers kept for each word besides how often it occurs: how many different words stand before
# it, how many stand behind it exactly once, exactly twice, and more often, and the sum of its
# pairs' counts. In a model of triples, a pair counts the different words before it.
WORD_NUMBERS = 5
# For the two words before a third: how often they occur so, and how many different words stand
# behind them exactly once, exactly twice, and more often.
CONTEXT_NUMBERS = 4
# A pair's count, and the numbers of a context whose triples lie in several buckets.
PAIR_NUMBERS = 1 + CONTEXT_NUMBERS


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in order, and where each value stands among them; quick if most are repeated."""
    found = pa.array(values).dictionary_encode()
    values = found.dictionary.to_numpy()
    order = np.argsort(values)
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return values[order], places[found.indices.to_numpy()]


@dataclass(frozen=True)
class Vocabulary:
    """The numbers of words, and where pairs and triples of them are kept.

    All numbers are below ``size``, whose last one stands for every unknown word. A pair is
    ``first * size + second``.
    """

    folder: str
    buckets: int
    size: int
    hot: np.ndarray

    def numbers_of(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words; ``hashes`` ascend."""
        found = np.full(len(hashes), self.size - 1, np.uint64)
        for bucket, at in by_bucket(bucket_of(hashes, self.buckets)):
            stored = load_arrays(self.folder, f"counts-{bucket}")
            if len(known := stored["hashes"]):
                places = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                same = known[places] == hashes[at]
                found[at[same]] = stored["ranks"][places[same]].astype(np.uint64) * np.uint64(self.buckets) + np.uint64(bucket)
        return found

    def split(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(pairs, np.uint64(self.size))

    def pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * np.uint64(self.size) + second

    @property
    def pair_bits(self) -> int:
        return self.triple_bits(self.size)

    def triple_bits(self, contexts: int) -> int:
        return max((contexts * self.size).bit_length(), 2)

    def pair_buckets(self, pairs: np.ndarray) -> np.ndarray:
        first, second = self.split(pairs)
        return np.where(np.isin(first, self.hot), second, first) % np.uint64(self.buckets)

    def is_dealt(self, contexts: np.ndarray) -> np.ndarray:
        """Whether the triples of a context are dealt out to several buckets."""
        first, second = self.split(contexts)
        return np.isin(first, self.hot) & np.isin(second, self.hot)

    def triple_buckets(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        last = np.where(self.is_dealt(contexts), tokens + np.uint64(1), np.uint64(0))
        return mix(contexts + last * np.uint64(0x9FB21C651E98DF25)) % np.uint64(self.buckets)

    def contexts(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word before each token, and the pair of words before it; ``first`` tells where texts begin.

        Before the first word of a text, and before that, stands its beginning.
        """
        begin = self.numbers_of(np.array([BEGIN]))
        before = np.where(first, begin, np.roll(tokens, 1))
        return before, self.pairs(np.where(first, begin, np.roll(before, 1)), before)


def _of_chunks(batches: Iterator[pa.RecordBatch], summarise) -> Iterator[pa.RecordBatch]:
    """Passes the tokens of several chunks at once to ``summarise``."""
    held, size = [], 0
    for _, data, offsets in text_chunks(batches):
        held.append(tokens_of(data, offsets)[:2])
        size += len(held[-1][0])
        if size >= FLUSH_ROWS:
            yield summarise(*map(np.concatenate, zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield summarise(*map(np.concatenate, zip(*held, strict=True)))


@dataclass(frozen=True)
class NgramModel:
    """Where a trained model's arrays are, and the totals that its probabilities need."""

    vocabulary: Vocabulary
    tokens: int
    words: int
    before: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    unseen: float
    order: int
    triple_discounts: np.ndarray

    def _of_words(self, words: np.ndarray) -> np.ndarray:
        """How often words occur, and their other numbers; zeros for unknown words."""
        found = np.zeros((len(words), 1 + WORD_NUMBERS), np.int64)
        known = np.flatnonzero(words != self.vocabulary.size - 1)
        for bucket, at in by_bucket(words[known] % np.uint64(self.vocabulary.buckets)):
            ranks = (words[known[at]] // np.uint64(self.vocabulary.buckets)).astype(np.int64)
            found[known[at], 0] = load_arrays(self.vocabulary.folder, f"counts-{bucket}")["counts"][ranks]
            found[known[at], 1:] = decoded(load_arrays(self.vocabulary.folder, f"words-{bucket}"), "words", ranks, WORD_NUMBERS)
        return found

    def _of_pairs(self, pairs: np.ndarray) -> np.ndarray:
        found = np.zeros((len(pairs), PAIR_NUMBERS), np.int64)
        for bucket, at in by_bucket(self.vocabulary.pair_buckets(pairs)):
            stored = load_arrays(self.vocabulary.folder, f"pairs-{bucket}")
            places = places_of(stored, "pairs", pairs[at], self.vocabulary.pair_bits)
            found[at[places >= 0]] = decoded(stored, "pairs", places[places >= 0], PAIR_NUMBERS)
        return found

    def _of_triples(self, contexts: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each triple occurs, and the numbers of its context."""
        of_context = np.zeros((len(tokens), CONTEXT_NUMBERS), np.int64)
        counts = np.zeros(len(tokens), np.int64)
        for bucket, at in by_bucket(self.vocabulary.triple_buckets(contexts, tokens)):
            stored = load_arrays(self.vocabulary.folder, f"triples-{bucket}")
            places = places_of(stored, "contexts", contexts[at], self.vocabulary.pair_bits)
            at, places = at[places >= 0], places[places >= 0]
            of_context[at] = decoded(stored, "contexts", places, CONTEXT_NUMBERS)
            triples = self.vocabulary.pairs(places.astype(np.uint64), tokens[at])
            places = places_of(stored, "triples", triples, self.vocabulary.triple_bits(len(stored["contexts-codes"])))
            counts[at[places >= 0]] = decoded(stored, "triples", places[places >= 0], 1)[:, 0]
        dealt = self.vocabulary.is_dealt(contexts)
        of_context[dealt] = self._of_pairs(contexts[dealt])[:, 1:]
        return counts, of_context

    def score(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """For each text its tokens, those that training knew, and log10 probabilities.

        ``base_score`` is that of single words with half a count added to each.
        """
        tokens, before, ends = tokens_of(data, offsets)
        first = before == BEGIN
        words, at = _distinct(np.r_[tokens, BEGIN])
        words = self.vocabulary.numbers_of(words)
        of_word = self._of_words(words)
        at, begin = at[:-1], at[-1]
        counts, preceding = of_word[at, 0], of_word[at, 1]
        context = of_word[np.where(first, begin, np.roll(at, 1))]
        tokens = words[at]
        before, contexts = self.vocabulary.contexts(tokens, first)
        pairs = self._of_pairs(self.vocabulary.pairs(before, tokens))[:, 0]

        alone = np.maximum(preceding - self.word_discounts[np.minimum(preceding, 3)], 0) / max(self.before, 1)
        alone += self.unseen / (self.words + 1)
        total = np.maximum(context[:, 5], 1)
        left = (context[:, 2:5] @ self.pair_discounts[1:]) / total
        together = np.maximum(pairs - self.pair_discounts[np.minimum(pairs, 3)], 0) / total
        probability = np.where(context[:, 5] > 0, together + left * alone, alone)
        if self.order == 3:
            triples, context = self._of_triples(contexts, tokens)
            total = np.maximum(context[:, 0], 1)
            together = np.maximum(triples - self.triple_discounts[np.minimum(triples, 3)], 0) / total
            left = (context[:, 1:] @ self.triple_discounts[1:]) / total
            probability = np.where(context[:, 0] > 0, together + left * probability, probability)
        base = (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))
        sums = lambda x: np.add.reduceat(x, np.r_[0, ends[:-1]]) if len(ends) else x
        return {
            "n_tokens": np.diff(ends, prepend=0),
            "n_known": sums((counts > 0).astype(np.int64)),
            "base_score": sums(np.log10(base)),
            "score": sums(np.log10(probability)),
        }


def _discounts(n: np.ndarray) -> np.ndarray:
    """What to take from counts of 0, 1, 2, and 3 or more, given how many counts are 1, 2, 3 and 4.

    Small or odd corpora can lack some of these; the discounts then stay within a
    twentieth of their bounds, so that unseen words always keep some probability.
    """
    share = n[0] / max(n[0] + 2 * n[1], 1)
    raw = np.array([k + 1 - (k + 2) * share * n[k + 1] / max(n[k], 1) for k in range(3)])
    return np.r_[0, np.clip(raw, 0.05 * np.arange(1, 4), 0.95 * np.arange(1, 4))]


def _how_many(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.array([(counts == k).sum() for k in range(1, 5)])


def train(docs: DataFrame, folder: str | None = None, order: int = 3) -> NgramModel:
    """Counts the runs of up to ``order`` words, 2 or 3, of all ``docs(text)`` and stores them under ``folder``.

    Without a folder, a new one is made in the session's shared checkpoint folder.
    Null texts count as empty ones; an empty table gives a model that knows no word.
    ``docs`` is read twice and has to give the same texts both times.
    """
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    spark = docs.sparkSession
    folder = f"{folder}/{uuid.uuid4().hex}" if folder else new_folder(spark, "ngrams")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("text")
    # A row for each bucket, so that each gets its files.
    every = spark.range(buckets).select(
        F.col("id").cast("int").alias("bucket"), F.lit(0).alias("columns"), F.lit(0).cast("long").alias("rows"), F.lit(b"").alias("data")
    )

    def merged(rows: DataFrame, merge, schema: str) -> DataFrame:
        return rows.union(every).repartitionById(buckets, F.col("bucket")).mapInArrow(merge, schema)

    def words_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summarise(tokens: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate([tokens, before[before == BEGIN]]), return_counts=True)
            return deal(bucket_of(words, buckets), words, counts)

        return _of_chunks(batches, summarise)

    def numbered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers a bucket's words by how often they occur, and returns the most frequent ones."""
        bucket, (words, counts) = gathered(batches, 2)
        words, counts = summed(words, counts.astype(np.int64))
        ranking = np.argsort(-counts, kind="stable")
        ranks = np.empty(len(words), np.min_scalar_type(len(words)))
        ranks[ranking] = np.arange(len(words))
        save_arrays(folder, f"counts-{bucket}", {"hashes": words, "ranks": ranks, "counts": counts[ranking]})
        hot = np.flatnonzero(4 * counts[ranking] > counts.sum()) * buckets + bucket  # three at most
        yield pa.RecordBatch.from_pylist([{"words": len(words), "hot": hot.tolist()}], pa.schema({"words": pa.int64(), "hot": pa.list_(pa.int64())}))

    counted = merged(texts.mapInArrow(words_of_texts, DEALT), numbered_words, "words long, hot array<long>").collect()
    size = max(row.words for row in counted) * buckets + 1
    if size >= 1 << 32:
        raise ValueError("too many different words: a pair of them must fit 64 bits")
    vocabulary = Vocabulary(folder, buckets, size, np.array(sorted(x for row in counted for x in row.hot), np.uint64))

    def pairs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summarise(tokens: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
            words, at = _distinct(tokens)
            tokens = vocabulary.numbers_of(words)[at]
            before, _ = vocabulary.contexts(tokens, before == BEGIN)
            pairs, counts = np.unique(vocabulary.pairs(before, tokens), return_counts=True)
            return deal(vocabulary.pair_buckets(pairs), pairs, counts)

        return _of_chunks(batches, summarise)

    def counted_triples(contexts: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Different contexts; for each triple, in order, the place of its context, its last word and its count."""
        contexts, at = np.unique(contexts, return_inverse=True)
        triples, counts = summed(vocabulary.pairs(at.astype(np.uint64), tokens), counts)
        at, tokens = vocabulary.split(triples)
        return contexts, at.astype(np.int64), tokens, counts

    def triples_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summarise(tokens: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
            words, at = _distinct(tokens)
            tokens = vocabulary.numbers_of(words)[at]
            _, contexts = vocabulary.contexts(tokens, before == BEGIN)
            contexts, at, tokens, counts = counted_triples(contexts, tokens, np.ones(len(tokens), np.int64))
            return deal(vocabulary.triple_buckets(contexts[at], tokens), contexts[at], tokens, counts)

        return _of_chunks(batches, summarise)

    def merged_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stores a bucket's triples and their contexts, and passes on what they say about pairs."""
        bucket, (contexts, tokens, counts) = gathered(batches, 3)
        contexts, at, tokens, counts = counted_triples(contexts, tokens, counts.astype(np.int64))
        numbers = np.stack([counts, counts == 1, counts == 2, counts >= 3], axis=1)
        numbers = summed(at, numbers)[1]
        stored, held = key_table("contexts", contexts, vocabulary.pair_bits)
        places = np.empty(len(held), np.uint64)
        places[held] = np.arange(len(held))
        stored |= coded("contexts", numbers[held])
        table, held = key_table("triples", vocabulary.pairs(places[at], tokens), vocabulary.triple_bits(len(contexts)))
        save_arrays(folder, f"triples-{bucket}", stored | table | coded("triples", counts[held, None]) | {"totals": _how_many(counts)})
        # Nothing but the beginning stands before the first word, so its pairs count as often as they occur.
        before = vocabulary.split(contexts)[1][at]
        often = np.where(before == vocabulary.numbers_of(np.array([BEGIN])), counts, 1)
        pairs, often = summed(vocabulary.pairs(before, tokens), often)
        yield deal(vocabulary.pair_buckets(pairs), pairs, often)
        dealt = vocabulary.is_dealt(contexts)
        contexts, numbers = contexts[dealt], numbers[dealt]
        yield deal(vocabulary.pair_buckets(contexts), contexts, np.zeros(len(contexts)), *numbers.T)

    def merged_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stores a bucket's pairs, and passes on what they say about their words."""
        bucket, columns = gathered(batches, 1 + PAIR_NUMBERS)
        pairs, numbers = summed(columns[0], columns[1:].T.astype(np.int64))
        table, held = key_table("pairs", pairs, vocabulary.pair_bits)
        counts = numbers[:, 0]
        save_arrays(folder, f"pairs-{bucket}", table | coded("pairs", numbers[held]) | {"totals": _how_many(counts)})
        numbers = np.zeros((2 * len(pairs), WORD_NUMBERS), np.int64)
        numbers[: len(pairs), 1:] = np.stack([counts == 1, counts == 2, counts >= 3, counts], axis=1)
        numbers[len(pairs) :, 0] = counts > 0  # a context of two beginnings is no pair that occurs
        words, numbers = summed(np.concatenate(vocabulary.split(pairs)), numbers)
        yield deal(words % np.uint64(buckets), words, *numbers.T)

    def stored_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stores the numbers of a bucket's words, and returns its part of the totals."""
        bucket, columns = gathered(batches, 1 + WORD_NUMBERS)
        words, found = summed(columns[0], columns[1:].T.astype(np.int64))
        counts = load_arrays(folder, f"counts-{bucket}")["counts"]
        numbers = np.zeros((len(counts), WORD_NUMBERS), np.int64)
        numbers[(words // np.uint64(buckets)).astype(np.int64)] = found
        save_arrays(folder, f"words-{bucket}", coded("words", numbers))
        real = np.arange(len(counts)) * buckets + bucket != vocabulary.numbers_of(np.array([BEGIN]))
        of_pairs = load_arrays(folder, f"pairs-{bucket}")["totals"]
        of_triples = load_arrays(folder, f"triples-{bucket}")["totals"] if order == 3 else np.zeros(4, np.int64)
        before = numbers[:, 0]
        totals = [counts[real].sum(), real.sum(), before.sum(), *_how_many(before), *of_pairs, *of_triples]
        yield pa.RecordBatch.from_arrays([pa.array([[int(x) for x in totals]])], ["totals"])

    pairs = texts.mapInArrow(pairs_of_texts, DEALT) if order == 2 else merged(texts.mapInArrow(triples_of_texts, DEALT), merged_triples, DEALT)
    totals = merged(merged(pairs, merged_pairs, DEALT), stored_words, "totals array<long>").collect()  # a row for each bucket
    tokens, words, before, *counts = np.sum([row[0] for row in totals], axis=0).tolist()
    of_words, of_pairs = _discounts(np.array(counts[:4])), _discounts(np.array(counts[4:8]))
    often = words - counts[0] - counts[1]
    unseen = of_words[1:] @ [counts[0], counts[1], often] / before if before else 1.0
    return NgramModel(vocabulary, tokens, words, before, of_pairs, of_words, float(unseen), order, _discounts(np.array(counts[8:])))


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs(doc_id, text)``.

    A null text is scored like an empty one, which is its end alone. Scores are log10
    probabilities of the text; ``10 ** (-score / n_tokens)`` is its perplexity.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            found = model.score(data, offsets)
            columns = [rows.column(0), *(pa.array(found[name]) for name in ("n_tokens", "n_known", "base_score", "score"))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        of_batches, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))
