"""Removed bytes against a search through all strings, in the order of the documents."""

import hashlib
import random

from quayside.llm.repeats import without_repeats


def expected(texts: dict, length: int) -> dict:
    seen, found = set(), {}
    for doc_id in sorted(texts, key=lambda k: (k is not None, k)):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            part = data[k : k + length]
            if part in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(part)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        runs = sum(g and not before for g, before in zip(gone, [0, *gone], strict=False))
        found[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return found


def removed(spark, texts: dict, length: int, **settings) -> dict:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = without_repeats(docs.selectExpr("*", "1 AS n_bytes", "'x' AS doc"), length, **settings).collect()
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows}


def test_made_up_texts_with_shared_passages(spark):
    draw = random.Random(4)
    some = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passages = [some(draw.randrange(80, 400)) for _ in range(6)]
    texts = {3 * k - 40: some(draw.randrange(150)) + draw.choice(passages)[draw.randrange(60) :] + some(draw.randrange(150)) for k in range(60)}
    texts |= {500: None, 501: "", 502: "ab" * 300, 503: "x" * 1000, 504: "ab" * 100, 505: texts[-40], None: passages[0]}
    wanted = expected(texts, 100)
    assert removed(spark, texts, 100) == wanted
    for hot_places in (1, 8):  # all phrases, or some of them, are searched without bringing their places together
        assert removed(spark, texts, 100, hot_places=hot_places) == wanted


def test_rows_without_an_id_or_with_a_shared_one(spark):
    draw = random.Random(6)
    some = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage, clean, twice = some(150), some(400), some(200)
    rows = [(1, passage), (None, clean), (None, some(400)), (7, some(50) + passage), (7, some(500)), (8, twice), (8, twice), (8, "short"), (8, "short")]
    # Equal strings at equal places of two rows without an id.
    rows += [(None, passage + some(30)), (None, passage + some(40))]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 100).collect()
    removed = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found)
    first = [x for x in removed if x[:2] in ((0, 180), (0, 190))]
    assert sorted(n for *_, n in first) == [0, 150]
    rest = [(0, 400, 0), (0, 400, 0), (1, 150, 150), (7, 200, 150), (7, 500, 0), (8, 5, 0), (8, 5, 0), (8, 200, 0), (8, 200, 200)]
    assert [x for x in removed if x not in first] == rest


def test_corpus(spark, small_documents):
    docs = spark.read.parquet(small_documents).select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    wanted = expected(texts, 100)
    assert removed(spark, texts, 100) == removed(spark, texts, 100, hot_places=3) == wanted


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(empty).collect() == []
