"""End-to-end jobs: the nightly batch report, CSV exports, the report bundle,
the one-day report and the report built straight from drop files.

Each job gates its inputs before writing anything, computes the consolidated
table once (written as the detail dataset in Parquet) and derives every
published figure from that written table, so each figure can be traced to
detail rows and no output re-runs the join. Nothing is collected to the
driver except the gate counts and, for lossless export, a marker check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.operators.quality import enforce_gates
from kennel.plans import report as R
from kennel.plans.consolidate import consolidate, consolidate_log, entry_facts, unified_log
from kennel.plans.drops import file_gate_counts, lines_of_passed_files
from kennel.session import fresh_path
from kennel.schemas import CONSOLIDATED_SCHEMA, GATE_COLUMNS, REGISTRY_COLUMNS
from kennel.sources.csv_files import (has_line_breaks, read_csv_lossless, read_csv_typed, read_inputs_from_uri,
                                      write_csv, write_csv_lossless)
from kennel.sources.client_files import parsed_feeds, read_data_lines
from kennel.sources.drops import (ACTIVITY_FEED, FEEDS, HEALTH_FEED, REGISTRY_FEED,
                                  parsed_drop_lines, rows_from_values)
from kennel.sources.tables import PetInputs

# Number of CSV part files the nightly export is spread over. Large exports
# should pass a size-based count (or None for one file per task).
EXPORT_FILES = 2


@dataclass(frozen=True)
class ReportPaths:
    """Output folders of one report run."""

    root: str

    @property
    def detail(self) -> str:
        return f"{self.root}/detail"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    @property
    def series(self) -> str:
        return f"{self.root}/series"

    @property
    def export(self) -> str:
        return f"{self.root}/export"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"


def gate_inputs(inputs: PetInputs) -> None:
    """Fail, naming table, column and count, if any required value is NULL."""
    enforce_gates([
        (inputs.activities, "pet_activities", GATE_COLUMNS["pet_activities"]),
        (inputs.health, "pet_health", GATE_COLUMNS["pet_health"]),
        (inputs.registry, "users", GATE_COLUMNS["users"]),
    ])


def write_detail(consolidated: DataFrame, path: str) -> DataFrame:
    """Write the consolidated rows once and return the written table."""
    consolidated.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return consolidated.sparkSession.read.schema(CONSOLIDATED_SCHEMA).parquet(path)


def publish_report(detail: DataFrame, paths: ReportPaths) -> DataFrame:
    """Write summary and series datasets computed from the detail rows.

    Returns the figures as one long table read back from what was written.
    """
    spark = detail.sparkSession
    R.summary_of_table(detail).write.mode("overwrite").parquet(paths.summary)
    R.chart_series_of_table(detail).write.mode("overwrite").parquet(paths.series)
    return R.figures_long(spark.read.parquet(paths.summary), spark.read.parquet(paths.series))


def report_bundle(inputs: PetInputs, out_root: str) -> DataFrame:
    """Publish detail, summary and series datasets; return the figures."""
    paths = ReportPaths(out_root)
    detail = write_detail(consolidate(inputs), paths.detail)
    return publish_report(detail, paths)


def pet_report_batch_job(inputs: PetInputs, out_root: str,
                         export_files: int | None = EXPORT_FILES) -> DataFrame:
    """Gate, consolidate once, export CSV, publish the report; return the detail."""
    gate_inputs(inputs)
    paths = ReportPaths(out_root)
    detail = write_detail(consolidate(inputs), paths.detail)
    write_csv(detail, paths.export, export_files)
    publish_report(detail, paths)
    return detail


def consolidated_csv_export(inputs: PetInputs, path: str,
                            files: int | None = EXPORT_FILES) -> DataFrame:
    """Write the consolidated table as plain headed CSV and read it back."""
    spark = inputs.registry.sparkSession
    detail = write_detail(consolidate(inputs), fresh_path(spark, "export-detail"))
    write_csv(detail, path, files)
    # Files without line breaks in their values can be split among tasks.
    return read_csv_typed(spark, path, CONSOLIDATED_SCHEMA, multi_line=has_line_breaks(detail))


def lossless_csv_export(inputs: PetInputs, path: str, files: int | None = None) -> DataFrame:
    """Write the consolidated table as CSV that reads back unchanged."""
    spark = inputs.registry.sparkSession
    detail = write_detail(consolidate(inputs), fresh_path(spark, "lossless-detail"))
    marker = write_csv_lossless(detail, path, files)
    return read_csv_lossless(spark, path, CONSOLIDATED_SCHEMA, marker)


def nightly_day_report(inputs: PetInputs, run_date: dt.date, out_base: str) -> DataFrame:
    """Report for one completed day, written under ``out_base/run_date=<day>``.

    Registry figures cover the whole registry; entry figures count the
    day's non-padding consolidated rows. Only that day's folder is replaced.
    """
    gate_inputs(inputs)
    spark = inputs.registry.sparkSession
    day = F.lit(run_date)
    log = unified_log(inputs).where(F.col("date") == day)
    facts = entry_facts(inputs, log=log, log_by=["activity_type"])
    by_label = facts.groupBy("activity_type").agg(F.sum("entries").cast("long").alias("value"))
    total = facts.agg(F.coalesce(F.sum("entries"), F.lit(0)).cast("long").alias("value"))
    kpis = R.summary_kpis(inputs)
    rows = (kpis.select(F.col("metric").alias("series"), F.lit(None).cast("string").alias("category"),
                        "value")
            .unionByName(R.pets_by_type(inputs).select(
                F.lit(R.SERIES_PETS_BY_TYPE).alias("series"), F.col("pet_type").alias("category"),
                F.col("count").alias("value")))
            .unionByName(R.owners_by_age_group(inputs).select(
                F.lit(R.SERIES_OWNERS_BY_AGE).alias("series"),
                F.col("owner_age_group").alias("category"), F.col("count").alias("value")))
            .unionByName(by_label.select(F.lit(R.SERIES_ENTRIES_BY_ACTIVITY).alias("series"),
                                         F.col("activity_type").alias("category"), "value"))
            .unionByName(total.select(F.lit("entries_total").alias("series"),
                                      F.lit(None).cast("string").alias("category"), "value")))
    out = rows.select(day.alias("run_date"), "series", "category", "value")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(out_base))
    return (spark.read.parquet(out_base).where(F.col("run_date") == day)
            .select("run_date", "series", "category", "value"))


def _report_of_passed_files(parsed: DataFrame, registry: DataFrame, paths: ReportPaths,
                            export_files: int | None) -> tuple[DataFrame, DataFrame]:
    """Publish the report of stored ``parsed`` lines whose file passes its gate; returns detail and figures.

    Registry = the registry table plus rows of passed registry files; logs =
    rows of passed activity and health files. The lines must be stored, since
    the consolidated join deals a hot pet's rows by their place in the input,
    which must be the same when a task is repeated.
    """
    counts = file_gate_counts(parsed).checkpoint()
    (counts.where(F.col("violations") > 0).select("drop_file", "feed", "violations")
     .write.mode("overwrite").parquet(paths.rejected))
    passed = lines_of_passed_files(parsed, counts)
    rows = {spec.name: rows_from_values(passed, spec) for spec in FEEDS.values()}
    inputs = PetInputs(rows[ACTIVITY_FEED.name], rows[HEALTH_FEED.name], registry.select(*REGISTRY_COLUMNS)
                       .unionByName(rows[REGISTRY_FEED.name].select(*REGISTRY_COLUMNS)))
    detail = write_detail(consolidate_log(unified_log(inputs), inputs.registry), paths.detail)
    write_csv(detail, paths.export, export_files)
    return detail, publish_report(detail, paths)


def drop_files_report_job(lines: DataFrame, registry: DataFrame, out_root: str,
                          export_files: int | None = None) -> DataFrame:
    """Consolidated table built from drop files that pass their gate.

    The lines are split once and checkpointed; the per-file gate counts decide
    which files pass. Writes the rejected-file list, the detail, a headed CSV
    export and the report datasets.
    """
    parsed = parsed_drop_lines(lines).checkpoint()
    return _report_of_passed_files(parsed, registry, ReportPaths(out_root), export_files)[0]


def csv_drop_report_job(registry: DataFrame, root_uri: str, out_root: str,
                        export_files: int | None = None) -> DataFrame:
    """The report's figures, straight from a storage folder of client CSV files.

    Files lie under ``root_uri`` in a folder named after their feed. Each is
    gated on its feed's required column; what is written, and how, is as in
    ``drop_files_report_job``.
    """
    spark = registry.sparkSession
    parsed = parsed_feeds(read_data_lines(spark, root_uri)).checkpoint()
    return _report_of_passed_files(parsed, registry, ReportPaths(out_root), export_files)[1]


def typed_inputs(spark, root_uri: str, filenames: dict[str, str] | None = None) -> PetInputs:
    """The three CSV inputs under a storage root, parsed once and stored under the shared folder.

    The gates, the count of rows per pet and the join each read them; straight
    from CSV, each would split every line again.
    """
    inputs, base = read_inputs_from_uri(spark, root_uri, filenames), fresh_path(spark, "typed-inputs")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{base}/{name}")

    return PetInputs(stored(inputs.activities, "pet_activities"), stored(inputs.health, "pet_health"),
                     stored(inputs.registry, "users"))


def ingest_validated(spark, root_uri: str, filenames: dict[str, str] | None = None) -> DataFrame:
    """Read the three CSV inputs under a storage root, gate them, consolidate."""
    inputs = typed_inputs(spark, root_uri, filenames)
    gate_inputs(inputs)
    return consolidate(inputs)


def nightly_batch_from_files(spark, root_uri: str, out_root: str,
                             filenames: dict[str, str] | None = None) -> DataFrame:
    """The nightly job on CSV inputs under a storage root: read, gate,
    consolidate once, export and publish; returns the detail rows."""
    return pet_report_batch_job(typed_inputs(spark, root_uri, filenames), out_root)
