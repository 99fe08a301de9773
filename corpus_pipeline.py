"""From raw documents to token ids: language, boilerplate, near duplicates, benchmark leaks, encoding.

Each stage is a function of (spark, docs, sf_dir) that works on everything the stage
before it kept. Its result is written as Parquet and read again as the next one's
``docs``, so a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import boilerplate, contamination, language, pieces, simhash
from quayside.session import work_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_LANGUAGE_SCORE = 0.5


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is more likely than not one that the labels name.

    Null texts and texts without a letter have no language and go. So does everything
    where no document has both a text and a label, as there is then no language to know.
    """
    found = language.identify(docs.select(*COLUMNS), language.fit(docs))
    sure = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).select(*COLUMNS)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many of them.

    Documents of which nothing is left stay, with an empty text; null texts stay null.
    """
    kept = boilerplate.drop_boilerplate(docs.select(*COLUMNS))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without an id come after all others, and of repeated rows one stays.
    Null texts and texts without words form one group.
    """
    # Ids can be missing or repeated, so rows are told apart by id and text.
    key = F.md5(F.concat_ws("\n", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"))
    rows = docs.select(*COLUMNS, key.alias("key"))
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    groups = simhash.near_duplicates(rows.select(order.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select("doc_id.key")
    return rows.dropDuplicates(["key"]).join(first, "key", "left_semi").select(*COLUMNS)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item.

    Items of fewer words count as a whole. Texts without words share nothing and stay.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    # Ids can be missing or repeated, so rows are told apart by id and text.
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("key"))
    leaks = contamination.contamination(rows.select(F.col("key").alias("doc_id"), "text"), items)
    return rows.join(leaks.where("contaminated").select(F.col("doc_id").alias("key")), "key", "left_anti").select(*COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document: none for an empty text, null for a null one."""
    return pieces.encode_documents(docs.select("doc_id", "text"), pieces.vocabulary_file()).select("doc_id", "ids", "n_ids")


STAGES = [
    ("language identification", identified_language),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("token encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
