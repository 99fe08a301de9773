"""The codes that differently spelled texts of the target tables stand for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside import schemas

CODE_FORMS = {"anzsic_code": r"^[A-Z][0-9]{0,4}\z", "area_code": r"^A[0-9]{6}\z"}


@F.pandas_udf(StringType())
def _compatible_form(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFKC")


def plain_code(text: Column) -> Column:
    """``text`` in plain-width capitals, without white space and double quotes."""
    bare = F.regexp_replace(_compatible_form(text), r'[\p{IsWhite_Space}"]', "")
    return F.translate(bare, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def code_spelling_map(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Every spelling of a code in either table, how many rows have it, and its code; NULL if it has none.

    Rows are counted first, so each spelling is looked at once.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in schemas.CODE_COLUMNS]))
    both = raw.select(cells).withColumn("is_raw", F.lit(True)).union(staged.select(cells).withColumn("is_raw", F.lit(False)))
    spellings = both.where("spelling IS NOT NULL").groupBy("column_name", "spelling").agg(
        F.count_if("is_raw").alias("raw_rows"), F.count_if(~F.col("is_raw")).alias("staged_rows")
    )
    plain = spellings.withColumn("plain", plain_code(F.col("spelling")))
    has_form = F.lit(False)
    for column, form in CODE_FORMS.items():
        has_form |= (F.col("column_name") == column) & F.col("plain").rlike(form)
    return plain.select("column_name", "spelling", F.when(has_form, F.col("plain")).alias("code"), "raw_rows", "staged_rows")
