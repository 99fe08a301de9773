"""Loading objects as they arrive, with Structured Streaming.

New objects are announced as rows of the bucket listing (``object_key``,
``bucket``, ``arrived_at``, ``producer``) landing as files in a folder, for
example written by a storage-event consumer. The stream reads that folder
with the file source, and each micro-batch runs its objects through the batch
loader of :mod:`quayside.plans.batches` in order of ``arrived_at`` then
``object_key``: every object is one all-or-nothing load, raw keys continue
after the table's largest key, and refused objects are recorded with their
reason in the target's ``outcome`` table and logged.

Exactly-once: the stream's checkpoint records which listing files were
consumed, and the outcome of every load, which names its object and arrival, is
published with its rows, so a micro-batch that is replayed after a stop skips the
objects it had already published. The next raw key is always the largest key of the published
table, which only changes by atomic publishes, so a restart never reuses or
skips a key.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from quayside.functions.values import load_time_literal
from quayside.plans import batches
from quayside.sinks.folder import FolderTable

log = logging.getLogger("quayside.streaming")

LISTING = StructType(
    [
        StructField("object_key", StringType()),
        StructField("bucket", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("producer", StringType()),
    ]
)


def listing_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Listing rows as a stream, file by file in the order the files arrived.

    Files count however old they are; by default the source skips those that are
    a week older than the newest.
    """
    return (
        spark.readStream.schema(LISTING)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "1000000d")
        .parquet(folder)
    )


def arrivals_as_loads(batch: DataFrame, job: str, at: dt.datetime) -> DataFrame:
    """A micro-batch of listing rows as batch loads, in order of arrival then key."""
    return batch.select(
        F.xxhash64("object_key", "arrived_at").alias("load_id"),  # an object that arrives again is loaded again
        F.lit(job).alias("job"),
        "object_key",
        load_time_literal(at).alias("load_time"),
        F.col("arrived_at").alias("_order1"),
        F.col("object_key").alias("_order2"),
    )


def arrival_outcomes(target: FolderTable, listing: DataFrame) -> DataFrame:
    """What became of each arrival in ``listing``, from the outcomes recorded with the target's loads.

    An outcome is published by the same rename as its load's rows, so the two never differ.
    """
    arrived = listing.select("object_key", "arrived_at", F.xxhash64("object_key", "arrived_at").alias("load_id"))
    found = batches.outcome_history(target).select("load_id", "status", "reason", "rows_loaded")
    return arrived.join(found, "load_id").select("object_key", "arrived_at", "status", "reason", "rows_loaded")


def start_object_loads(
    listing: DataFrame,
    lines: DataFrame,
    target: FolderTable,
    job: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that loads each arriving object into ``target``.

    With ``available_now`` the query consumes what has arrived and stops;
    otherwise it keeps running with the default micro-batch trigger.
    """
    spark = lines.sparkSession

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        batch = batch.persist()
        try:
            # A micro-batch names few objects (bounded by the files per trigger),
            # so their keys go to the scan as an IN filter that can skip row groups.
            named = [r["object_key"] for r in batch.select("object_key").distinct().collect()]
            mine = lines.filter(F.col("object_key").isin(named))
            outcomes = batches.run_loads(spark, arrivals_as_loads(batch, job, at), mine, target, job)
            refused = outcomes.filter(F.col("status") != batches.LOADED).select("object_key", "reason").collect()
            for row in refused:
                log.warning("batch %s: %s refused (%s)", batch_id, row["object_key"], row["reason"])
        finally:
            batch.unpersist()

    writer = listing.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
