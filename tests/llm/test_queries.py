"""Columns that the ready-made corpus queries add to what their operators return."""

import os
import zlib

from quayside.llm import queries


def test_parts_and_sizes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    part = lambda doc_id, of: zlib.crc32(str(doc_id).encode()) % of

    shards = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in shards} == {k: (len(t) + 8, zlib.crc32(t)) for k, t in texts.items()}
    counts = [sum(r.shard == k for r in shards) for k in range(24)]
    assert sum(counts) == len(texts) and max(counts) - min(counts) <= 1
    assert {(r.law, r.grown_shard) for r in shards} == {("rows", None)}
    assert sorted((r.shard, r.slot) for r in shards) == [(k, slot) for k, n in enumerate(counts) for slot in range(n)]

    scores = queries.document_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in scores} == {k: part(k, 5) == 1 for k in texts}
    assert {r.train_tokens for r in scores} == {sum(len(t.split()) + 1 for k, t in texts.items() if part(k, 5) != 1)}
    languages = queries.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in languages} == {k: part(k, 3) == 1 for k in texts}
