"""Boilerplate lines: lines that a site repeats on many of its pages.

A line's share is the number of the site's pages that hold it, divided by all the
site's pages. A site can't have many lines above a given share: their shares add
up to the mean number of distinct lines on a page, so there are at most that mean
divided by the share. The list of a site's boilerplate stays short however many
pages the site has, and can travel to the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

MAX_SHARE = 0.05
MIN_PAGES = 5
# Keys of boilerplate lines, eight bytes each, that may be broadcast.
BROADCAST_LINES = 1_000_000


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """(site, boilerplate): keys of the lines on more than ``max_share`` of a site's pages.

    A line must be on ``min_pages`` pages too, so that small sites keep what they
    say once. Blank lines never count, spaces around a line make no difference,
    and pages without a site form a site of their own.
    """
    own = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), _key))
    pages = docs.select(F.col(site).alias("site"), own.alias("own"))
    # A null line stands for the page itself, so one count serves pages and lines.
    held = (
        pages.select("site", F.explode(F.concat(F.array(F.lit(None).cast("long")), F.coalesce("own", F.array()))).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
    )
    held = held.where((F.col("pages") >= min_pages) | F.col("line").isNull())
    total = held.where("line IS NULL").select(F.col("site").alias("of"), F.col("pages").alias("all_pages"))
    return (
        held.where("line IS NOT NULL")
        .join(total, F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("pages") > F.col("all_pages") * max_share)
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``lines_dropped`` added.

    Every row stays, also when nothing of its text does; a null text stays null
    and has no lines to drop. Kept lines keep their order and spaces.
    """
    found = materialize(boilerplate_lines(docs, site, max_share, min_pages))
    keys = found.agg(F.sum(F.size("boilerplate"))).first()[0] or 0
    # The rows travel as one column, so that none of their names can clash.
    row, text = F.col("row"), F.col("row.text")
    joined = docs.select(F.struct("*").alias("row")).join(
        F.broadcast(found) if keys <= BROADCAST_LINES else found, row[site].eqNullSafe(F.col("site")), "left"
    )
    kept = F.filter(_lines(text), lambda x: ~F.array_contains("boilerplate", _key(x)))
    some = F.col("boilerplate").isNotNull() & text.isNotNull()
    dropped = F.when(some, F.size(_lines(text)) - F.size("kept")).otherwise(0)
    rest = F.when(some, F.array_join("kept", "\n")).otherwise(text)
    return (
        joined.withColumn("kept", F.when(some, kept))
        .select(row.withField("text", rest).withField("lines_dropped", dropped).alias("row"))
        .select("row.*")
    )
