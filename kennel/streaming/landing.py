"""Streaming sources over the landing zone, and idempotent micro-batch sinks.

Landing layout:

* drop files: one Parquet file per delivered drop file, holding its lines
  (``drop_file``, ``line_no``, ``feed``, ``line``, ``received_at``). A file
  is never split across micro-batches, so every batch sees whole drop files
  and per-file gates can be decided inside the batch.
* logs: the activity and health logs as Parquet files partitioned by
  ``drop_date``, one folder per night.

Files are picked up oldest first (by modification time), ``max_files`` per
micro-batch. Progress lives in the query's checkpoint folder, so a restarted
query resumes after the last committed batch.

``write_batch`` stores a micro-batch's result under ``batch_id=<n>`` with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kennel.schemas import ACTIVITY_SCHEMA, HEALTH_SCHEMA
from kennel.session import few_listing_tasks, few_reading_tasks
from kennel.sources.tables import FEED_LINES_SCHEMA

BATCH_COLUMN = "batch_id"

ACTIVITY_STREAM_SCHEMA = T.StructType(ACTIVITY_SCHEMA.fields
                                      + [T.StructField("drop_date", T.DateType())])
HEALTH_STREAM_SCHEMA = T.StructType(HEALTH_SCHEMA.fields
                                    + [T.StructField("drop_date", T.DateType())])


def drop_file_stream(spark: SparkSession, landing: str, max_files: int = 50) -> DataFrame:
    """Lines of newly landed drop files, whole files per micro-batch."""
    return (spark.readStream.schema(FEED_LINES_SCHEMA)
            .option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false")
            .parquet(landing))


def log_stream(spark: SparkSession, folder: str, schema: T.StructType,
               max_files: int = 50) -> DataFrame:
    """A log landing folder partitioned by ``drop_date``, night by night."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            .option("latestFirst", "false")
            .option("basePath", folder)
            .parquet(folder))


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``out/batch_id=<n>``, replacing them."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{out.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """All stored micro-batch rows (with ``batch_id``); empty when none yet."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", out).parquet(f"{out.rstrip('/')}/")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], full)
        raise


def run_available(query_builder, checkpoint: str, name: str):
    """Start a query that processes everything available, then stops."""
    spark = SparkSession.active()
    # Each micro-batch lists its files again.
    with few_listing_tasks(spark), few_reading_tasks(spark):
        query = (query_builder.option("checkpointLocation", checkpoint)
                 .queryName(name).trigger(availableNow=True).start())
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
    return query
