"""The language model against one counted in plain Python, and the room that it takes."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from quayside.llm import ngram_model, packed_arrays


def drawn_texts(count, words, seed):
    """Made-up texts in which a few words are very frequent."""
    draw = random.Random(seed)
    return [" ".join(f"w{int(words ** draw.random())}" for _ in range(draw.randrange(60))) for _ in range(count)]


def discounts(counts):
    n = [sum(c == k for c in counts) for k in range(1, 5)]
    share = n[0] / max(n[0] + 2 * n[1], 1)
    raw = [k + 1 - (k + 2) * share * n[k + 1] / max(n[k], 1) for k in range(3)]
    return [0, *(min(max(x, 0.05 * k), 0.95 * k) for k, x in enumerate(raw, 1))]


def plain_scores(texts, asked):
    """Interpolated modified Kneser-Ney with triples, from dictionaries."""
    def said(text):
        return ["<", "<", *text.split(), ">"]

    triples = Counter(tuple(s[i - 2 : i + 1]) for s in map(said, texts) for i in range(2, len(s)))
    pairs = Counter()
    for (_, b, c), count in triples.items():
        pairs[b, c] += count if b == "<" else 1
    words = Counter(c for _, c in pairs)
    levels = []
    for counts in (triples, pairs):
        behind = defaultdict(list)
        for key, count in counts.items():
            behind[key[:-1]].append(count)
        levels.append((counts, behind, discounts(counts.values())))
    off = discounts(words.values())
    unseen = sum(off[min(c, 3)] for c in words.values()) / sum(words.values())

    def probability(a, b, c):
        found = max(words[c] - off[min(words[c], 3)], 0) / sum(words.values()) + unseen / (len(words) + 1)
        for key, (counts, behind, less) in zip(((b, c), (a, b, c)), reversed(levels), strict=True):
            if others := behind.get(key[:-1]):
                count = counts[key] - less[min(counts[key], 3)]
                found = (max(count, 0) + sum(less[min(k, 3)] for k in others) * found) / sum(others)
        return found

    return [sum(math.log10(probability(*s[i - 2 : i + 1])) for i in range(2, len(s))) for s in map(said, asked)]


def test_scores_equal_those_from_plain_counts(spark):
    texts, asked = drawn_texts(300, 500, 1), drawn_texts(50, 900, 2)
    docs, others = (spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (texts, asked))
    model = ngram_model.train(docs.repartition(3))
    assert len(model.vocabulary.hot) > 1
    scores = {r.doc_id: r.score for r in ngram_model.score_documents(others, model).collect()}
    for doc_id, want in enumerate(plain_scores(texts, asked)):
        assert math.isclose(scores[doc_id], want, rel_tol=1e-9)


def test_model_takes_few_bytes_for_each_triple(spark, tmp_path):
    texts = drawn_texts(10000, 20000, 3)
    triples = len({(a, b, c) for t in texts for s in [["<", "<", *t.split(), ">"]] for a, b, c in zip(s, s[1:], s[2:], strict=False)})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ngram_model.train(docs, tmp_path.as_uri())
    assert sum(f.stat().st_size for f in Path(tmp_path).rglob("*") if f.is_file()) < 20 * triples


@pytest.mark.parametrize("bits", [2, 17, 36, 64])
def test_key_table(bits):
    draw = np.random.default_rng(bits)
    keys = np.unique(draw.integers(0, 2**bits, 5000, np.uint64))
    held, lacking = keys[::2], keys[1::2]
    table, order = packed_arrays.key_table("k", held, bits)
    assert (held[order][packed_arrays.places_of(table, "k", held, bits)] == held).all()
    assert (packed_arrays.places_of(table, "k", lacking, bits) == -1).all()
    none, _ = packed_arrays.key_table("k", held[:0], bits)
    assert (packed_arrays.places_of(none, "k", held, bits) == -1).all()


def test_dealt_columns_come_back():
    draw = np.random.default_rng(4)
    keys, numbers = np.sort(draw.integers(0, 2**64, 1000, np.uint64)), draw.integers(0, 9, 1000)
    buckets = draw.integers(0, 3, 1000)
    dealt = packed_arrays.deal(buckets, keys, numbers)
    for row in range(3):
        bucket, columns = packed_arrays.gathered([dealt.slice(row, 1)], 3)
        assert (columns == [keys[buckets == bucket], numbers[buckets == bucket], np.zeros((buckets == bucket).sum())]).all()
