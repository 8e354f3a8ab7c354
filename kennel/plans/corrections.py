"""Mend the stored event log where files came with their columns in another order.

Fields bind by position, so such a file puts labels and durations in each
other's place. Its lines are read anew by the names in its header. The stored
log isn't rewritten: the new rows are published beside it with the list of
files that they replace, and readers see the change in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.plans.drops import lines_of_passed_files, log_entries, file_gate_counts
from kennel.sources.drops import ACTIVITY_FEED, HEALTH_FEED, by_feed, data_lines, file_headers, gate_value
from kennel.sources.versions import publish, versions

LOG_FEEDS = (ACTIVITY_FEED.name, HEALTH_FEED.name)


def reordered_files(lines: DataFrame) -> DataFrame:
    """(drop_file, names): log files whose header names the declared columns, each once, in another order."""
    declared = by_feed(F.col("feed"), lambda s: F.array(*map(F.lit, s.names)))
    names = F.split("found", ",", -1)
    return (file_headers(lines.where(F.col("feed").isin(*LOG_FEEDS)))
            .where((names != declared) & (F.sort_array(names) == F.sort_array(declared))).select("drop_file", names.alias("names")))


def correct_reordered_files(lines: DataFrame, root: str) -> None:
    """Read reordered files by their headers and publish their rows, and the list of the files, under ``root``.

    The gate judges the new rows. Another run publishes the same again.
    """
    files = reordered_files(lines).checkpoint()
    declared = by_feed(F.col("feed"), lambda s: F.array(*map(F.lit, s.names)))
    values = F.transform(declared, lambda name: F.get("values", (F.array_position("names", name) - 1).cast("int")))
    parsed = data_lines(lines.where(F.col("feed").isin(*LOG_FEEDS)).join(files, "drop_file")).withColumn("values", values)
    gate_null = by_feed(F.col("feed"), lambda s: gate_value(F.col("values"), s).isNull())
    parsed = parsed.select("drop_file", "line_no", "feed", "values", gate_null.alias("gate_null")).checkpoint()

    def write(folder: str) -> None:
        log_entries(lines_of_passed_files(parsed, file_gate_counts(parsed))).write.parquet(f"{folder}/log")
        files.write.parquet(f"{folder}/files")

    publish(lines.sparkSession, root, write)


def corrected_log(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    """The stored ``log`` with the rows of corrected files in the place of their old ones, and which these are."""
    found = versions(spark, root)
    log = log.withColumn("corrected", F.lit(False))
    if not found:
        return log
    files = spark.read.parquet(f"{found[-1].folder}/files").select("drop_file")
    rows = spark.read.parquet(f"{found[-1].folder}/log").withColumn("corrected", F.lit(True))
    return log.join(files, "drop_file", "left_anti").unionByName(rows.select(*log.columns))
