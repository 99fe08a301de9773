"""Benchmark passages in training documents, found with a positional inverted index.

A posting says where a term stands: row and position. Terms are words together
with the word that follows, and only those that occur in the benchmark get
postings; no other can be part of a match. Each benchmark window starts from the
postings of its rarest term, shifted by the term's offset in the window, and keeps
the places at which every other term of the window has its shifted posting too.

Passages in which words were inserted, left out or changed are found on the same
postings: most terms of a window have to stand within a given distance of their places.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.sizing import DEFAULT_BROADCAST_ROWS
from quayside.session import materialize

# What stands between words: every ASCII character but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, with A-Z as a-z; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, _BETWEEN), lambda word: word != "")


def _pairs(column: str) -> Column:
    """Each word of an array with its successor (null after the last)."""
    return F.arrays_zip(F.col(column).alias("word"), F.slice(F.col(column), 2, F.greatest(F.size(column), F.lit(1))).alias("next"))


def _windows(items: DataFrame, length: int) -> DataFrame:
    """(window, words, item_ids): the distinct runs of ``length`` words, or shorter whole items."""
    spoken = items.select("item_id", words(F.col("text")).alias("said")).where(F.size("said") > 0)
    first = F.sequence(F.lit(1), F.greatest(F.size("said") - length + 1, F.lit(1)))
    return (
        spoken.select("item_id", "said", F.explode(first).alias("first"))
        .select("item_id", F.slice("said", F.col("first"), length).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(F.md5(F.array_join("words", " ")).alias("window"), "words", "item_ids")
    )


def _near(terms: DataFrame, counts: DataFrame, postings: DataFrame, distance: int, least: float, sent) -> DataFrame:
    """(row, start, window, found): where a share of ``least`` of a window's terms stand close to their places.

    ``found`` terms are at most ``distance`` words from where they would be if the window
    began at ``start``. With room for k missing terms, one of the k + 1 rarest is there in
    every match, so the search starts from those.
    """
    ranked = terms.join(counts, "term", "left").groupBy("window").agg(
        F.array_sort(F.collect_set(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "at", "term"))).alias("terms")
    )
    ranked = ranked.withColumn("least", F.ceil(F.size("terms") * F.lit(least)).cast("int"))
    first = ranked.select("window", "least", "terms", F.explode(F.slice("terms", F.lit(1), F.size("terms") - F.col("least") + 1)).alias("first"))
    first = sent(first.where("first.postings > 0"))
    begun = postings.join(first, F.col("first.term") == F.col("term")).select(
        "row", (F.col("at") - F.col("first.at")).alias("start"), "window", "least", F.explode("terms").alias("x")
    )
    # Places meet in blocks of positions, so that a term that a text repeats costs no more than its postings.
    block = lambda at: F.floor(at / (2 * distance + 1))
    due = F.col("start") + F.col("x.at")
    wanted = begun.select(
        "row", "start", "window", "least", "x.term", F.col("x.at").alias("place"), due.alias("due"),
        F.explode(F.array_distinct(F.array(block(due - distance), block(due + distance)))).alias("block"),
    )
    return (
        wanted.join(postings.withColumn("block", block(F.col("at"))), ["row", "term", "block"])
        .where(F.abs(F.col("at") - F.col("due")) <= distance)
        .groupBy("row", "start", "window")
        .agg(F.least(F.size(F.collect_set("place")), F.size(F.collect_set("at"))).alias("found"), F.first("least").alias("least"))
        .where("found >= least")
        .select("row", "start", "window", "found")
    )


def matches(
    docs: DataFrame, items: DataFrame, length: int = 10, distance: int = 3, least: float = 0.75
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Every occurrence of a benchmark window in the documents, exact or with words changed.

    Returns the rows (row, doc_id, n_words), the exact matches (row, start, window), the
    proximity matches (row, start, window, found), which include the exact ones, and the
    windows (window, words, item_ids). In a proximity match, ``found`` terms, at least
    the share ``least`` of the window's, stand within ``distance`` words of their places. ``row`` numbers the documents' rows, so rows
    that share a doc_id, or have none, are told apart.
    """
    windows = _windows(items, length)
    terms = windows.select("window", F.size("words").alias("size"), F.posexplode(_pairs("words")).alias("at", "pair"))
    terms = terms.select(
        "window", "size", "at", F.col("pair.word").alias("word"), F.when(F.col("size") > 1, F.col("pair.next")).alias("next")
    ).where("next IS NOT NULL OR size = 1")
    terms = materialize(terms.withColumn("term", F.xxhash64("word", "next")))
    # What travels to the postings is no larger than this table, whose rows are counted.
    count, lone = terms.agg(F.count("*"), F.count_if(F.col("next").isNull()) > 0).first()
    sent = F.broadcast if count <= DEFAULT_BROADCAST_ROWS else lambda table: table
    known = sent(terms.select("word", "next", "term").distinct())

    rows = docs.select("doc_id", words(F.col("text")).alias("said")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "said", F.size("said").alias("n_words")
    )
    placed = rows.select("row", "doc_id", "n_words", F.posexplode_outer(_pairs("said")).alias("at", "pair")).select(
        "row", "doc_id", "n_words", "at", F.col("pair.word").alias("_word"), F.col("pair.next").alias("_next")
    )
    follows = F.col("next") == F.col("_next")
    placed = placed.join(
        known, (F.col("word") == F.col("_word")) & ((follows | F.col("next").isNull()) if lone else follows), "left"
    )
    # The first position of each row stays without a term too: it stands for the row.
    index = materialize(
        placed.where("term IS NOT NULL OR coalesce(at, 0) = 0").select("row", "doc_id", "n_words", "at", "term")
    )
    every_row = index.where("coalesce(at, 0) = 0").select("row", "doc_id", "n_words").distinct()
    postings = index.where("term IS NOT NULL").select("row", "at", "term")

    counts = postings.groupBy("term").agg(F.count("*").alias("postings"))
    ranked = terms.join(counts, "term", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "at", "term")).alias("rarest"),
        F.collect_set(F.struct("at", "term")).alias("terms"),
    )
    ranked = sent(ranked.where("rarest.postings > 0"))
    begun = postings.join(ranked, F.col("rarest.term") == F.col("term")).select(
        "row", (F.col("at") - F.col("rarest.at")).alias("start"), "window", "terms"
    )
    wanted = begun.where("start >= 0").select(
        "row", "start", "window", F.size("terms").alias("size"), F.explode("terms").alias("x")
    )
    wanted = wanted.select("row", "start", "window", "size", (F.col("start") + F.col("x.at")).alias("at"), "x.term")
    full = (
        wanted.join(postings, ["row", "at", "term"])
        .groupBy("row", "start", "window")
        .agg(F.count("*").alias("found"), F.first("size").alias("size"))
        .where("found = size")
        .select("row", "start", "window")
    )
    return every_row, full, _near(terms, counts, postings, distance, least, sent), windows


def _items_of(found: DataFrame, windows: DataFrame, name: str) -> DataFrame:
    """(row, ``name``): the ids of the items whose windows were found, sorted as text."""
    return (
        found.select("row", "window")
        .distinct()
        .join(windows, "window")
        .select("row", F.explode("item_ids").alias("item"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias(name))
    )


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, proximity: bool = False) -> DataFrame:
    """What each row of ``docs(doc_id, text)`` shares with ``items(item_id, text)``.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a window),
    n_items and items_sha256 (the items whose windows occur: their number, and the
    SHA-256 of their ids, sorted as text and joined by commas), and contaminated.
    A null or wordless text has no hits, a wordless item no windows; repeated items
    count once, and items without an id count for the words but not as items.

    All these tell of exact occurrences. With ``proximity``, near_items has the ids of the
    items of which a window occurs exactly or with a few words inserted, left out or changed.
    """
    every_row, found, near, windows = matches(docs, items, length)
    found = materialize(found)
    hit = (
        found.join(windows.select("window", F.size("words").alias("size")), "window")
        .select("row", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at"))
        .distinct()
        .groupBy("row")
        .agg(F.count("*").alias("n_hit"))
    )
    none = F.array().cast("array<string>")
    items_found = F.coalesce("items", none)
    rows = every_row.join(hit, "row", "left").join(_items_of(found, windows, "items"), "row", "left")
    if proximity:
        rows = rows.join(_items_of(near, windows, "near_items"), "row", "left")
    return (
        rows.select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(items_found).cast("long").alias("n_items"),
            F.sha2(F.array_join(items_found, ",").cast("binary"), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            *([F.coalesce("near_items", none).alias("near_items")] if proximity else []),
        )
    )
