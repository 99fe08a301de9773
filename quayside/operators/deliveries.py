"""How clean each producer's deliveries are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.transfers import object_transfer_audit
from quayside.sources import landing


def producer_quality_report(objects: DataFrame, lines: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per producer and month of arrival (UTC): objects, lines, refused lines, and objects damaged on the way.

    A line is refused if a strict load would refuse it. Lines are counted by object first, so an object
    with a third of all lines doesn't meet in one task. Objects of no known producer form a group.
    """
    parsed = landing.strict_rows(landing.data_lines(lines), keep=["object_key"], code_limit=schemas.CODE_LENGTH)
    read = parsed.groupBy("object_key").agg(
        F.count("*").alias("data_lines"), F.count_if(F.col("refusal").isNotNull()).alias("refused")
    )
    sent = object_transfer_audit(objects, lines, chunks).select("object_key", "status")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    listed = objects.select("object_key", "producer", F.trunc(day, "month").alias("month"))
    return (
        listed.join(read, "object_key", "left")
        .join(sent, "object_key", "left")
        .groupBy("producer", "month")
        .agg(
            F.count("*").alias("objects"),
            F.coalesce(F.sum("data_lines"), F.lit(0)).alias("data_lines"),
            F.coalesce(F.sum("refused"), F.lit(0)).alias("refused_lines"),
            F.count_if(F.col("refused") > 0).alias("refused_objects"),
            F.count_if(F.col("status") == "damaged").alias("damaged_objects"),
            F.count_if(F.col("status") == "unrecorded").alias("unrecorded_objects"),
        )
        .withColumn("refused_share", F.col("refused_lines") / F.nullif("data_lines", F.lit(0)))
    )
