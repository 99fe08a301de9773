"""CSV files of the raw table's rows, which a strict load reads back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.operators.tables import raw_latest_per_key
from quayside.sources import csv_files, landing


def export_csv(raw: DataFrame, folder: str) -> None:
    """Writes the current row of each natural key to CSV files in the new folder ``folder``.

    Each file begins with the source header. Quotes are doubled; an empty string is written as
    two quotes, and NULL as nothing.
    """
    rows = raw_latest_per_key(raw).select(*schemas.DATA_COLUMNS).toDF(*schemas.SOURCE_TO_TARGET)
    rows.write.csv(
        folder,
        header=True,
        escape='"',
        nullValue="",
        emptyValue='""',
        lineSep="\n",
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_exported(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all CSV files below ``folder`` by the strict rules; computing them fails at a line that is refused."""
    lines = csv_files.object_lines(spark, folder, join_breaks=True)
    rows = landing.strict_rows(landing.data_lines(lines), keep=["object_key", "line_no"])
    return landing.require_accepted(rows).select(*schemas.SOURCE_TO_TARGET)
