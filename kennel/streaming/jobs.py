"""Incremental jobs over the landing zone.

Each ``run_*`` function starts a Structured Streaming query that processes
everything that has landed and stops (``availableNow``), keeping its
progress in ``checkpoint``; calling it again later processes only new files.
Each ``read_*`` function returns the job's current result from what the
query stored under ``out``.

* ``run_drop_ingest``: drop files gated one by one; rows of passed activity
  and health files are cleaned and appended to the unified log, failed files
  are recorded.
* ``run_csv_ingest``: the same straight from the client's CSV files.
* ``run_gate_monitor``: every landed drop file's gate result, once per file.
* ``run_entries_by_month``: monthly counts per label, a stateful aggregate
  whose complete result is rewritten after each micro-batch.
* ``run_event_dedup``: one row per distinct log entry with the night it first
  arrived and its number of copies; each batch stores its own counts.
* ``run_daily_cutoff``: per day and source, rows that arrived within seven
  nights of the day and rows that came later; late rows are stored apart and
  each day's final on-time count is published once its cutoff has passed.
* ``run_late_days``: per arrival night, the earlier days that received late
  rows and so need their day report rerun.

Micro-batch outputs are written under ``batch_id=<n>`` and replaced if the
batch is replayed, so a stop at any point followed by a restart neither
loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.functions.cleaning import year_month
from kennel.operators.skew import width_for
from kennel.plans.consolidate import clean_log, stack_logs
from kennel.plans.drops import (drop_gate_results, file_gate_counts, lines_of_passed_files,
                                log_entries)
from kennel.sources.client_files import data_lines, parsed_feeds, raw_line_stream
from kennel.sources.drops import ACTIVITY_FEED, HEALTH_FEED, parsed_drop_lines
from kennel.streaming.landing import (ACTIVITY_STREAM_SCHEMA, HEALTH_STREAM_SCHEMA,
                                      drop_file_stream, log_stream, read_batches,
                                      run_available, write_batch)

INGESTED_SCHEMA = T.StructType([
    T.StructField("drop_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("source", T.StringType()), T.StructField("pet_id", T.LongType()),
    T.StructField("date", T.DateType()), T.StructField("activity_type", T.StringType()),
    T.StructField("duration_minutes", T.StringType()), T.StructField("issue", T.StringType()),
    T.StructField("resolution", T.StringType()),
])
# CSV files carry no line numbers.
CSV_INGESTED_SCHEMA = T.StructType([f for f in INGESTED_SCHEMA if f.name != "line_no"])
LOG_FEEDS = (ACTIVITY_FEED.name, HEALTH_FEED.name)
REJECTED_SCHEMA = T.StructType([
    T.StructField("drop_file", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("violations", T.LongType()),
])
GATE_MONITOR_SCHEMA = T.StructType([
    T.StructField("drop_file", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("feed", T.StringType()), T.StructField("gate_column", T.StringType()),
    T.StructField("data_rows", T.LongType()), T.StructField("violations", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])
ENTRY_KEY = ["source", "pet_id", "date", "activity_type", "duration_minutes", "issue",
             "resolution"]


# Drop files ------------------------------------------------------------------

def _store_passed(parsed: DataFrame, out: str, batch_id: int, columns: list[str]) -> None:
    """Gate a micro-batch's files, then store the cleaned rows of those that pass and list the others."""
    parsed = parsed.persist()
    counts = file_gate_counts(parsed).persist()
    rows = log_entries(lines_of_passed_files(parsed, counts))
    write_batch(rows.select(*columns), f"{out}/log", batch_id)
    write_batch(counts.where(F.col("violations") > 0).select(*REJECTED_SCHEMA.fieldNames()),
                f"{out}/rejected", batch_id)
    counts.unpersist()
    parsed.unpersist()


def run_drop_ingest(spark: SparkSession, landing: str, checkpoint: str, out: str,
                    max_files: int = 50) -> None:
    """Gate newly landed activity and health drop files and append passed rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        logs = batch.where(F.col("feed").isin(*LOG_FEEDS))
        _store_passed(parsed_drop_lines(logs), out, batch_id, INGESTED_SCHEMA.fieldNames())

    stream = drop_file_stream(spark, landing, max_files)
    run_available(stream.writeStream.foreachBatch(handle), checkpoint, "drop_ingest")


def run_csv_ingest(spark: SparkSession, landing: str, checkpoint: str, out: str,
                   max_files: int = 50) -> None:
    """Gate newly landed client CSV files and append the cleaned rows of those that pass.

    Files land under ``landing`` in a folder named after their feed; registry
    files are left alone. A file belongs to one micro-batch as a whole, which
    decides its gate before any of its rows are stored.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_feeds(data_lines(batch, landing)).where(F.col("feed").isin(*LOG_FEEDS))
        _store_passed(parsed, out, batch_id, CSV_INGESTED_SCHEMA.fieldNames())

    stream = raw_line_stream(spark, landing, max_files)
    run_available(stream.writeStream.foreachBatch(handle), checkpoint, "csv_ingest")


def read_csv_ingested(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/log", CSV_INGESTED_SCHEMA).drop("batch_id")


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/log", INGESTED_SCHEMA).drop("batch_id")


def read_rejected(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rejected", REJECTED_SCHEMA).drop("batch_id")


def _gate_monitor_batch(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        received = batch.groupBy("drop_file").agg(F.min("received_at").alias("received_at"))
        result = drop_gate_results(batch).join(received, "drop_file")
        write_batch(result.select(*GATE_MONITOR_SCHEMA.fieldNames()), out, batch_id)
    return handle


def run_gate_monitor(spark: SparkSession, landing: str, checkpoint: str, out: str,
                     max_files: int = 50) -> None:
    """Record each newly landed drop file's gate result."""
    stream = drop_file_stream(spark, landing, max_files)
    run_available(stream.writeStream.foreachBatch(_gate_monitor_batch(out)), checkpoint,
                  "gate_monitor")


def read_gate_monitor(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, GATE_MONITOR_SCHEMA).drop("batch_id")


# Logs ----------------------------------------------------------------------

def _log_streams(spark: SparkSession, activities: str, health: str, max_files: int) -> DataFrame:
    a = log_stream(spark, activities, ACTIVITY_STREAM_SCHEMA, max_files)
    h = log_stream(spark, health, HEALTH_STREAM_SCHEMA, max_files)
    return stack_logs(a, h, keep_source=True, keep_drop_date=True)


def run_entries_by_month(spark: SparkSession, activities: str, health: str, checkpoint: str,
                         out: str, max_files: int = 50) -> None:
    """Keep monthly entry counts per cleaned label up to date."""
    log = clean_log(_log_streams(spark, activities, health, max_files))
    counts = (log.groupBy(year_month("date").alias("year_month"), "activity_type")
              .agg(F.count(F.lit(1)).alias("count")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/current")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(handle), checkpoint,
                  "entries_by_month")


def read_entries_by_month(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/current").select("year_month", "activity_type", "count")


def run_event_dedup(spark: SparkSession, activities: str, health: str, checkpoint: str,
                    out: str, max_files: int = 50) -> None:
    """Distinct raw log entries with first arrival night and copy count.

    A copy may arrive at any later time. Instead of keeping all entries in
    state, each micro-batch stores the entries it saw; reading merges them.
    """
    log = _log_streams(spark, activities, health, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Few entries repeat, so counting before the shuffle would only fill memory.
        rows = batch.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *ENTRY_KEY)
        entries = rows.groupBy(*ENTRY_KEY).agg(F.min("drop_date").alias("first_drop_date"),
                                               F.count(F.lit(1)).alias("copies"))
        write_batch(entries, f"{out}/entries", batch_id)

    run_available(log.writeStream.foreachBatch(handle), checkpoint, "event_dedup")


def read_event_dedup(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("source", T.StringType()), T.StructField("pet_id", T.LongType()),
        T.StructField("date", T.DateType()), T.StructField("activity_type", T.StringType()),
        T.StructField("duration_minutes", T.StringType()), T.StructField("issue", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("first_drop_date", T.DateType()), T.StructField("copies", T.LongType())])
    entries = read_batches(spark, f"{out}/entries", schema)
    return (entries.repartition(width_for(entries), *ENTRY_KEY).groupBy(*ENTRY_KEY)
            .agg(F.min("first_drop_date").alias("first_drop_date"), F.sum("copies").alias("copies")))


def run_daily_cutoff(spark: SparkSession, activities: str, health: str, checkpoint: str,
                     out: str, cutoff_nights: int = 7, max_files: int = 50) -> None:
    """Per (day, source): rows within ``cutoff_nights`` of the day, and later ones.

    A row is on time when its day is known and it arrived at most
    ``cutoff_nights`` nights after it. Each micro-batch stores its on-time
    counts per day and its late rows apart (never added to a day). Nights
    arrive in order, so once a night later than day + ``cutoff_nights`` has
    arrived the day can get no more on-time rows: the batch that first sees
    such a night also publishes that day's final on-time count under
    ``closed/``.
    """
    log = _log_streams(spark, activities, health, max_files).where(F.col("date").isNotNull())
    on_time = F.datediff(F.col("drop_date"), F.col("date")) <= cutoff_nights

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn("on_time", on_time)
        write_batch(marked.where(F.col("on_time"))
                    .groupBy("date", "source").agg(F.count(F.lit(1)).alias("rows")),
                    f"{out}/on_time", batch_id)
        write_batch(marked.where(~F.col("on_time")).drop("on_time"), f"{out}/late_rows", batch_id)
        _close_days(spark, batch, out, batch_id, cutoff_nights)

    run_available(log.writeStream.foreachBatch(handle), checkpoint, "daily_cutoff")


NIGHTS_SCHEMA = T.StructType([T.StructField("source", T.StringType()),
                              T.StructField("last_night", T.DateType())])
ON_TIME_SCHEMA = T.StructType([T.StructField("date", T.DateType()),
                               T.StructField("source", T.StringType()),
                               T.StructField("rows", T.LongType())])


def _close_days(spark: SparkSession, batch: DataFrame, out: str, batch_id: int,
                cutoff_nights: int) -> None:
    """Publish the days whose cutoff passed with this batch's nights.

    The logs may be at different nights, so each one closes its own days.
    """
    before = (read_batches(spark, f"{out}/nights", NIGHTS_SCHEMA).where(F.col("batch_id") < batch_id)
              .groupBy("source").agg(F.max("last_night").alias("before")))
    now = batch.groupBy("source").agg(F.max("drop_date").alias("last_night"))
    write_batch(now, f"{out}/nights", batch_id)
    nights = (now.join(before, "source", "left").where("before IS NULL OR last_night > before"))
    parts = read_batches(spark, f"{out}/on_time", ON_TIME_SCHEMA).where(F.col("batch_id") <= batch_id)
    closes = F.date_add(F.col("date"), cutoff_nights)
    closed = (parts.join(F.broadcast(nights), "source")
              .where((closes < F.col("last_night")) & (F.col("before").isNull() | (closes >= F.col("before"))))
              .groupBy("date", "source").agg(F.sum("rows").cast("long").alias("on_time")))
    write_batch(closed, f"{out}/closed", batch_id)


def read_closed_days(spark: SparkSession, out: str) -> DataFrame:
    """Days published as closed, with their final on-time counts."""
    return read_batches(spark, f"{out}/closed", T.StructType([
        T.StructField("date", T.DateType()), T.StructField("source", T.StringType()),
        T.StructField("on_time", T.LongType())])).drop("batch_id")


def read_daily_cutoff(spark: SparkSession, out: str) -> DataFrame:
    counts = read_batches(spark, f"{out}/on_time", T.StructType([
        T.StructField("date", T.DateType()), T.StructField("source", T.StringType()),
        T.StructField("rows", T.LongType())]))
    late = read_batches(spark, f"{out}/late_rows", T.StructType([
        T.StructField("date", T.DateType()), T.StructField("source", T.StringType())]))
    on_time = counts.groupBy("date", "source").agg(F.sum("rows").alias("on_time"))
    too_late = late.groupBy("date", "source").agg(F.count(F.lit(1)).alias("too_late"))
    return (on_time.join(too_late, ["date", "source"], "full")
            .select("date", "source",
                    F.coalesce("on_time", F.lit(0)).cast("long").alias("on_time"),
                    F.coalesce("too_late", F.lit(0)).cast("long").alias("too_late")))


def run_late_days(spark: SparkSession, activities: str, health: str, checkpoint: str,
                  out: str, late_after_nights: int = 1, max_files: int = 50) -> None:
    """Per arrival night, earlier days that received late rows."""
    log = _log_streams(spark, activities, health, max_files)
    late = (F.col("date").isNotNull()
            & (F.datediff(F.col("drop_date"), F.col("date")) > late_after_nights))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(late).groupBy("drop_date", "date")
                    .agg(F.count(F.lit(1)).alias("rows")), out, batch_id)

    run_available(log.writeStream.foreachBatch(handle), checkpoint, "late_days")


def read_late_days(spark: SparkSession, out: str) -> DataFrame:
    parts = read_batches(spark, out, T.StructType([
        T.StructField("drop_date", T.DateType()), T.StructField("date", T.DateType()),
        T.StructField("rows", T.LongType())]))
    return parts.groupBy("drop_date", "date").agg(F.sum("rows").cast("long").alias("rows"))
