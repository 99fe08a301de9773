"""The operators of this package on the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    boilerplate,
    contamination,
    conversations,
    fingerprints,
    hard_negatives,
    language,
    ngram_model,
    pieces,
    pseudonyms,
    repeats,
    sharding,
    similar_vectors,
    simhash,
)
from quayside.session import materialize

# Pseudonyms can be undone with the key. Jobs on real data pass one of their own.
EXAMPLE_KEY = b"an example, not a secret"
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _id_remainder(divisor: int) -> Column:
    """Splits documents into parts that never change, by the CRC-32 of the id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay after an edit of half the text."""
    return fingerprints.edited_likeness(_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into shards whose row counts differ by one at most.

    ``size`` is what a document takes in a shard: its UTF-8 bytes and eight more.
    """
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.shuffle_into_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is left without the 100-byte strings that occur earlier."""
    return repeats.without_repeats(_table(spark, sf_dir, "documents")).drop("kept")


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise_documents(docs, EXAMPLE_KEY)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of all documents, and whether decoding them gives the text back."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return pieces.encode_documents(docs, pieces.vocabulary_file()).drop("text")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of three words trained on four fifths of them."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_id_remainder(5) == 1, F.lit(False))
    model = ngram_model.train(docs.where(~held_out), order=3)
    return ngram_model.score_documents(docs, model).withColumn("held_out", held_out)


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats on many of its documents."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.drop_boilerplate(docs)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are at most three bits apart."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document shares with the benchmark in runs of ten words, exactly or with words changed."""
    docs, items = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")
    return contamination.contamination(docs, items, proximity=True)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_id_remainder(3) == 1, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of 0.9 or more."""
    return similar_vectors.near_duplicates(_table(spark, sf_dir, "embeddings"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every embedding whose id is divisible by 100."""
    return hard_negatives.hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def conversation_repairs(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The faults of the conversations ``conv_ids``, and a digest of their cheapest repair.

    ``audit`` holds the initials of the edits and ``repaired_sha256`` the hash of the
    repaired turns, a line each. Conversations without turns have no faults or edits.
    """
    rows = materialize(conversations.judged(turns))
    line = F.when(F.col("edit") != conversations.DELETE, F.concat("role", F.lit(":"), "text"))
    steps = F.array_sort(F.collect_list(F.struct("step", "edit", line.alias("line"))))
    repairs = (
        conversations.cheapest_repairs(rows)
        .groupBy("conv_id")
        .agg(F.sum("cost").alias("cost"), steps.alias("steps"))
        .select("conv_id", "cost", F.array_join("steps.edit", "").alias("audit"), F.array_join("steps.line", "\n").alias("repaired"))
    )
    counts = conversations.fault_counts(rows)
    known = conv_ids.select(F.col("conv_id").alias("id")).distinct()
    found = known.join(counts, F.col("id").eqNullSafe(counts.conv_id), "left").drop("conv_id")
    found = found.join(repairs, F.col("id").eqNullSafe(repairs.conv_id), "left").drop("conv_id")
    numbers = ["gaps", *conversations.FAULTS, "illegal", "cost"]
    return found.select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"),
    )
