"""Jobs over the nightly drop files: typed rows, per-file gates, malformed
line audit and quarantine, header check and delivery inventory.

Per-file figures are single aggregations over the lines with conditional
counts, so header-only files get their row without a join, and a file
holding a large share of all lines is reduced by map-side partial
aggregation. Applying a per-file verdict back to that file's rows uses the
skew-safe join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.functions.parsing import is_blank, strip_line_end
from kennel.operators.skew import hot_keys_from_counts, salted_join
from kennel.plans.consolidate import SOURCE_ACTIVITY, SOURCE_HEALTH, clean_log
from kennel.session import fresh_path
from kennel.sources.drops import (ACTIVITY_FEED, HEALTH_FEED, LINE_PLACE, REGISTRY_FEED, FeedSpec, by_feed,
                                  data_lines, drop_rows, file_headers, gate_value, line_problem,
                                  rows_from_values, with_values)


def _with_line_flags(lines: DataFrame) -> DataFrame:
    values = F.col("values")
    return with_values(lines).select(
        "drop_file", "feed", "line_no", "received_at", "is_data",
        by_feed(F.col("feed"), lambda s: gate_value(values, s).isNull()).alias("gate_null"),
        by_feed(F.col("feed"), lambda s: line_problem(values, s)).alias("problem"))


def activity_drop_rows(lines: DataFrame) -> DataFrame:
    """Every activity drop file's data lines as typed activity rows."""
    return drop_rows(lines, ACTIVITY_FEED)


def health_drop_rows(lines: DataFrame) -> DataFrame:
    """Every health drop file's data lines as typed health-visit rows."""
    return drop_rows(lines, HEALTH_FEED)


def registry_drop_rows(lines: DataFrame) -> DataFrame:
    """Every registry drop file's data lines as typed registry rows."""
    return drop_rows(lines, REGISTRY_FEED)


def drop_gate_results(lines: DataFrame) -> DataFrame:
    """Per file: the feed's gate column, data rows, NULL violations, verdict."""
    flags = _with_line_flags(lines)
    per_file = flags.groupBy("drop_file", "feed").agg(
        F.count_if(F.col("is_data")).alias("data_rows"),
        F.count_if(F.col("is_data") & F.col("gate_null")).alias("violations"))
    return per_file.select(
        "drop_file", "feed", by_feed(F.col("feed"), lambda s: F.lit(s.gate_column))
        .alias("gate_column"),
        F.col("data_rows").cast("long").alias("data_rows"),
        F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"))


def malformed_line_audit(lines: DataFrame) -> DataFrame:
    """Per file: data lines, malformed lines and the first malformed line."""
    flags = _with_line_flags(lines)
    bad = F.col("is_data") & F.col("problem").isNotNull()
    return flags.groupBy("drop_file", "feed").agg(
        F.count_if(F.col("is_data")).cast("long").alias("data_lines"),
        F.count_if(bad).cast("long").alias("malformed_lines"),
        F.min(F.when(bad, F.col("line_no"))).cast("int").alias("first_bad_line"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every malformed data line with its location, reason and text."""
    rows = data_lines(lines)
    problem = by_feed(F.col("feed"), lambda s: line_problem(F.col("values"), s))
    return (rows.withColumn("reason", problem).where(F.col("reason").isNotNull())
            .select("drop_file", "line_no", "feed", "reason", F.col("text").alias("line")))


def quarantine_drop_lines(lines: DataFrame, accepted_dir: str, quarantine_dir: str) -> DataFrame:
    """Store malformed lines apart from the accepted ones; return the quarantine.

    Both folders are replaced. Accepted lines keep their raw text so the
    usual typed readers can run over them later.
    """
    rows = data_lines(lines)
    problem = by_feed(F.col("feed"), lambda s: line_problem(F.col("values"), s))
    # Judged lines are stored first: a filter on the verdict would split every line again for each check.
    judged = rows.select("drop_file", "line_no", "feed", F.col("text").alias("line"), "received_at",
                         problem.alias("reason"))
    path = fresh_path(lines.sparkSession, "judged-lines")
    judged.write.parquet(path)
    marked = lines.sparkSession.read.schema(judged.schema).parquet(path)
    (marked.where(F.col("reason").isNull())
     .select("drop_file", "line_no", "feed", "line", "received_at")
     .write.mode("overwrite").parquet(accepted_dir))
    (marked.where(F.col("reason").isNotNull())
     .select("drop_file", "line_no", "feed", "reason", "line")
     .write.mode("overwrite").parquet(quarantine_dir))
    return lines.sparkSession.read.parquet(quarantine_dir)


def header_check(lines: DataFrame) -> DataFrame:
    """Files whose header does not name the declared columns in order."""
    expected = by_feed(F.col("feed"), lambda s: F.lit(s.header))
    return (file_headers(lines).withColumn("expected", expected)
            .where(~F.col("found").eqNullSafe(F.col("expected")))
            .select("drop_file", "feed", "found", "expected"))


def drop_night(drop_file: F.Column) -> F.Column:
    """The drop night: the date directory after 'incoming/' in the file path."""
    return F.try_to_date(F.regexp_extract(drop_file, r"incoming/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))


def drop_file_inventory(lines: DataFrame) -> DataFrame:
    """Per (drop night, feed): files, data lines, header-only files, arrival span."""
    text = strip_line_end(F.col("line"))
    is_data = (F.col("line_no") > 1) & ~is_blank(text)
    per_file = lines.groupBy("drop_file", "feed").agg(
        F.count_if(is_data).alias("data_lines"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return (per_file.groupBy(drop_night(F.col("drop_file")).alias("drop_night"), "feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("data_lines").cast("long").alias("data_lines"),
        F.count_if(F.col("data_lines") == 0).cast("long").alias("header_only_files"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received")))


def file_gate_counts(parsed: DataFrame) -> DataFrame:
    """Per file with data rows: (drop_file, feed, rows, violations)."""
    return parsed.groupBy("drop_file", "feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("gate_null")).cast("long").alias("violations"))


# Names of failed files are broadcast up to this number, some 100 MB.
BROADCAST_FILES = 1_000_000


def lines_of_passed_files(parsed: DataFrame, counts: DataFrame) -> DataFrame:
    """Parsed lines of files without gate violations, where they lie.

    The names of failed files are broadcast, which keeps the lines' order. If
    there are very many, both sides are shuffled instead, files with more lines
    than a task should take are salted, and the result is checkpointed, so that
    its order is fixed as well.
    """
    failed = counts.where(F.col("violations") > 0).select("drop_file")
    if failed.count() <= BROADCAST_FILES:
        return parsed.join(F.broadcast(failed), "drop_file", "left_anti")
    hot = hot_keys_from_counts(parsed.sparkSession, counts, ["drop_file"], "rows")
    return salted_join(parsed, failed, "drop_file", "left_anti", hot=hot).checkpoint()


def passed_data_lines(lines: DataFrame, *specs: FeedSpec) -> DataFrame:
    """Data lines, with their ``values``, of the feeds' files that pass their gate."""
    parsed = data_lines(lines.where(F.col("feed").isin(*(s.name for s in specs))))
    gate_null = by_feed(F.col("feed"), lambda s: gate_value(F.col("values"), s).isNull())
    failed = parsed.where(gate_null).select("drop_file").distinct()
    return parsed.join(failed, "drop_file", "left_anti")


def log_entries(parsed: DataFrame, keep: tuple[str, ...] = LINE_PLACE) -> DataFrame:
    """Lines of activity and health files, with their ``values``, as rows of the cleaned log with their ``source``."""
    activities = rows_from_values(parsed, ACTIVITY_FEED, keep).withColumn("source", F.lit(SOURCE_ACTIVITY))
    health = (rows_from_values(parsed, HEALTH_FEED, keep).withColumnRenamed("visit_date", "date")
              .withColumn("source", F.lit(SOURCE_HEALTH)))
    return clean_log(activities.unionByName(health, allowMissingColumns=True))
