"""Shared folders of a session.

Scratch tables, checkpoints and stream progress go under the checkpoint
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system,
so a lost executor never takes them along). Only a local session without
that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.filesystem import Files


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="quayside-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run's scratch output."""
    return f"{checkpoint_root(spark).rstrip('/')}/quayside/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` checkpointed (eagerly) to the shared checkpoint folder.

    The returned DataFrame reads the written rows: its lineage is cut, two
    jobs reading it see the same rows, and a lost executor costs no
    recomputation of the plan behind it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to a new folder, for jobs that read it several times; it is removed afterwards.

    Unlike a checkpoint, it takes no room once the block that needs it has ended.
    """
    spark = df.sparkSession
    folder = work_folder(spark, "scratch")
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        files = Files(spark)
        if files.exists(folder):
            files.delete(folder)
