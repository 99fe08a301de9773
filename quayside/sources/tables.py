"""Reading the landing and target tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.sizing import spread


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored objects' lines, spread over the cores when the files give fewer splits."""
    return spread(read_table(spark, folder, "landing_lines"))


@dataclass
class Landing:
    """The bucket listing and the stored objects' lines."""

    objects: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Landing":
        return cls(read_table(spark, folder, "landing_objects"), read_lines(spark, folder))
