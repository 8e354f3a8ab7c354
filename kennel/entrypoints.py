"""Ready-to-run jobs over a data folder.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables and returns the job's result as a lazy DataFrame. Jobs that publish
files write them to a fresh folder under the session's shared folder
(``spark.checkpoint.dir``); the library functions they wrap take explicit
output paths instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.plans import audits as A
from kennel.plans import consolidate as C
from kennel.plans import deliveries as V
from kennel.plans import habits as H
from kennel.plans import report as R
from kennel.plans import revisions as N
from kennel.plans import steps as P
from kennel.plans import drops as D
from kennel.plans import estimates as X
from kennel.plans import forecast as Q
from kennel.plans import jobs as J
from kennel.plans import model as M
from kennel.plans import nightly as T
from kennel.plans import usage as U
from kennel.plans import visits as W
from kennel.session import fresh_path
from kennel.sources.tables import (PetInputs, read_activities, read_collar_activities, read_drop_manifest,
                                   read_feed_lines, read_health, read_inputs, read_registry)

# Day reported by the one-day report when no day is given: the last day of
# the service period.
DEFAULT_RUN_DATE = dt.date(2024, 12, 31)
# Jobs that are run again as nights arrive are run up to these nights, then up to the last one.
REFRESH_NIGHTS = (dt.date(2022, 12, 31), dt.date(2023, 12, 31), None)


def consolidate(spark: SparkSession, root: str) -> DataFrame:
    return C.consolidate(read_inputs(spark, root))


def unified_event_log(spark: SparkSession, root: str) -> DataFrame:
    return C.unified_event_log(read_inputs(spark, root, with_drop_date=True))


def summary_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.summary_kpis(read_inputs(spark, root))


def pets_by_type(spark: SparkSession, root: str) -> DataFrame:
    return R.pets_by_type(read_inputs(spark, root))


def owners_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return R.owners_by_age_group(read_inputs(spark, root))


def pet_type_share(spark: SparkSession, root: str) -> DataFrame:
    return R.pet_type_share(read_inputs(spark, root))


def entries_by_month(spark: SparkSession, root: str) -> DataFrame:
    return R.entries_by_month(read_inputs(spark, root))


def entries_by_activity(spark: SparkSession, root: str) -> DataFrame:
    return R.entries_by_activity(read_inputs(spark, root))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    return R.chart_series(read_inputs(spark, root))


def monthly_entries_by_activity(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_entries_by_activity(read_inputs(spark, root))


# Audits ---------------------------------------------------------------------

def gate_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.gate_violation_counts(read_inputs(spark, root))


def schema_describe(spark: SparkSession, root: str) -> DataFrame:
    return A.consolidated_schema_rows(read_inputs(spark, root))


def activity_label_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return A.activity_label_cleaning(read_inputs(spark, root).activities)


def orphan_event_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.orphan_event_audit(read_inputs(spark, root))


def pets_without_events(spark: SparkSession, root: str) -> DataFrame:
    return A.pets_without_events(read_inputs(spark, root))


def duplicate_event_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_event_audit(read_inputs(spark, root, with_drop_date=True))


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return A.registry_conflicts(read_inputs(spark, root).registry)


def data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return A.data_quality_scorecard(read_inputs(spark, root, with_drop_date=True))


def unknown_label_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.unknown_label_audit(read_inputs(spark, root))


def implausible_dates(spark: SparkSession, root: str) -> DataFrame:
    return A.implausible_dates(read_inputs(spark, root, with_drop_date=True))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return A.late_arrival_report(read_inputs(spark, root, with_drop_date=True))


def duration_numeric(spark: SparkSession, root: str) -> DataFrame:
    return A.duration_numeric(read_inputs(spark, root))


def duration_stats_by_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.duration_stats_by_activity(read_inputs(spark, root))


# Usage analytics ------------------------------------------------------------

def monthly_active_pets(spark: SparkSession, root: str) -> DataFrame:
    return U.monthly_active_pets(read_inputs(spark, root))


def daily_entry_counts(spark: SparkSession, root: str) -> DataFrame:
    return U.daily_entry_counts(read_inputs(spark, root))


def weekday_activity_pattern(spark: SparkSession, root: str) -> DataFrame:
    return U.weekday_activity_pattern(read_inputs(spark, root))


def age_group_activity_mix(spark: SparkSession, root: str) -> DataFrame:
    return U.age_group_activity_mix(read_inputs(spark, root))


def cumulative_monthly_entries(spark: SparkSession, root: str) -> DataFrame:
    return U.cumulative_monthly_entries(read_inputs(spark, root))


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    return U.month_over_month_change(read_inputs(spark, root))


def first_activity_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return U.first_activity_cohorts(read_inputs(spark, root))


def rolling_7day_entries(spark: SparkSession, root: str) -> DataFrame:
    return U.rolling_7day_entries(read_inputs(spark, root))


def daily_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return U.daily_volume_anomalies(read_inputs(spark, root))


def monthly_entries_trend(spark: SparkSession, root: str) -> DataFrame:
    return U.monthly_entries_trend(read_inputs(spark, root))


def top_active_pets(spark: SparkSession, root: str) -> DataFrame:
    return U.top_active_pets(read_inputs(spark, root))


def owner_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return U.owner_portfolio(read_inputs(spark, root))


def activity_minutes_by_pet_type(spark: SparkSession, root: str) -> DataFrame:
    return U.activity_minutes_by_pet_type(read_inputs(spark, root))


def inactive_pets(spark: SparkSession, root: str) -> DataFrame:
    return U.inactive_pets(read_inputs(spark, root))


def pet_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return U.pet_activity_profile(read_inputs(spark, root))


def activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    return U.activity_streaks(read_activities(spark, root))


def health_visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    return U.health_visit_gaps(read_health(spark, root))


def registry_type_normalisation(spark: SparkSession, root: str) -> DataFrame:
    return A.registry_type_normalisation(read_registry(spark, root))


def health_followup_intervals(spark: SparkSession, root: str) -> DataFrame:
    return U.health_followup_intervals(read_health(spark, root))


def owner_activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return U.owner_activity_heatmap(read_inputs(spark, root))


def health_issue_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return U.health_issue_breakdown(read_inputs(spark, root))


def health_visits_by_month_and_type(spark: SparkSession, root: str) -> DataFrame:
    return U.health_visits_by_month_and_type(read_inputs(spark, root))


# Drop files -----------------------------------------------------------------

def activity_drop_rows(spark: SparkSession, root: str) -> DataFrame:
    return D.activity_drop_rows(read_feed_lines(spark, root))


def health_drop_rows(spark: SparkSession, root: str) -> DataFrame:
    return D.health_drop_rows(read_feed_lines(spark, root))


def registry_drop_rows(spark: SparkSession, root: str) -> DataFrame:
    return D.registry_drop_rows(read_feed_lines(spark, root))


def drop_gate_results(spark: SparkSession, root: str) -> DataFrame:
    return D.drop_gate_results(read_feed_lines(spark, root))


def malformed_line_audit(spark: SparkSession, root: str) -> DataFrame:
    return D.malformed_line_audit(read_feed_lines(spark, root))


def header_check(spark: SparkSession, root: str) -> DataFrame:
    return D.header_check(read_feed_lines(spark, root))


def drop_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return D.drop_file_inventory(read_feed_lines(spark, root))


def malformed_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_path(spark, "quarantine")
    return D.quarantine_drop_lines(read_feed_lines(spark, root), f"{out}/accepted",
                                   f"{out}/quarantine")


# End-to-end jobs ------------------------------------------------------------

def pet_report_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return J.pet_report_batch_job(read_inputs(spark, root), fresh_path(spark, "batch-report"))


def drop_files_report_job(spark: SparkSession, root: str) -> DataFrame:
    return J.drop_files_report_job(read_feed_lines(spark, root), read_registry(spark, root),
                                   fresh_path(spark, "drop-report"))


def consolidated_csv_export(spark: SparkSession, root: str) -> DataFrame:
    return J.consolidated_csv_export(read_inputs(spark, root), fresh_path(spark, "csv-export"))


def lossless_csv_export(spark: SparkSession, root: str) -> DataFrame:
    return J.lossless_csv_export(read_inputs(spark, root), fresh_path(spark, "lossless-export"))


def report_bundle(spark: SparkSession, root: str) -> DataFrame:
    return J.report_bundle(read_inputs(spark, root), fresh_path(spark, "report-bundle"))


def nightly_day_report(spark: SparkSession, root: str) -> DataFrame:
    return J.nightly_day_report(read_inputs(spark, root), DEFAULT_RUN_DATE,
                                fresh_path(spark, "day-report"))


# Estimates and graph ----------------------------------------------------------

def approx_summary_kpis(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_summary_kpis(read_inputs(spark, root))


def approx_monthly_active_pets(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_monthly_active_pets(read_inputs(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_duration_quantiles(read_inputs(spark, root))


def hot_pet_detection(spark: SparkSession, root: str) -> DataFrame:
    return X.hot_pet_detection(read_inputs(spark, root).activities)


def household_components(spark: SparkSession, root: str) -> DataFrame:
    return U.household_components(read_registry(spark, root))


def pet_type_from_activity(spark: SparkSession, root: str) -> DataFrame:
    inputs = read_inputs(spark, root)
    return M.pet_type_from_activity(inputs.activities, inputs.registry)


# Individual steps of the nightly job -------------------------------------------

def project_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.project_columns(read_inputs(spark, root))


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.rename_columns(read_inputs(spark, root))


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.derive_columns(read_inputs(spark, root))


def filter_is_null(spark: SparkSession, root: str) -> DataFrame:
    return P.filter_is_null(read_inputs(spark, root))


def predicate_equals(spark: SparkSession, root: str) -> DataFrame:
    return P.predicate_equals(read_inputs(spark, root))


def case_when(spark: SparkSession, root: str) -> DataFrame:
    return P.case_when(read_inputs(spark, root))


def default_label(spark: SparkSession, root: str) -> DataFrame:
    return P.default_label_step(read_inputs(spark, root))


def canonical_labels(spark: SparkSession, root: str) -> DataFrame:
    return P.canonical_labels(read_inputs(spark, root))


def sentinel_to_null(spark: SparkSession, root: str) -> DataFrame:
    return P.sentinel_to_null_step(read_inputs(spark, root))


def conditional_override(spark: SparkSession, root: str) -> DataFrame:
    return P.conditional_override_step(read_inputs(spark, root))


def fill_nulls(spark: SparkSession, root: str) -> DataFrame:
    return P.fill_nulls(read_inputs(spark, root))


def gate_activity_date(spark: SparkSession, root: str) -> DataFrame:
    return P.gate(read_inputs(spark, root), "pet_activities")


def gate_health_pet_id(spark: SparkSession, root: str) -> DataFrame:
    return P.gate(read_inputs(spark, root), "pet_health")


def gate_user_pet_id(spark: SparkSession, root: str) -> DataFrame:
    return P.gate(read_inputs(spark, root), "users")


def left_join_registry(spark: SparkSession, root: str) -> DataFrame:
    return P.left_join_registry(read_inputs(spark, root))


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.count_rows(read_inputs(spark, root))


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_rows(read_inputs(spark, root))


def group_count(spark: SparkSession, root: str) -> DataFrame:
    return P.group_count_step(read_inputs(spark, root))


def owner_count(spark: SparkSession, root: str) -> DataFrame:
    return P.owner_count(read_inputs(spark, root))


def pet_count(spark: SparkSession, root: str) -> DataFrame:
    return P.pet_count(read_inputs(spark, root))


def sort_ascending(spark: SparkSession, root: str) -> DataFrame:
    return P.sort_ascending(read_inputs(spark, root))


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    return P.union_by_name(read_inputs(spark, root))


def date_month(spark: SparkSession, root: str) -> DataFrame:
    return P.date_month(read_inputs(spark, root))


def date_year(spark: SparkSession, root: str) -> DataFrame:
    return P.date_year(read_inputs(spark, root))


def string_lpad(spark: SparkSession, root: str) -> DataFrame:
    return P.string_lpad(read_inputs(spark, root))


def string_concat(spark: SparkSession, root: str) -> DataFrame:
    return P.string_concat(read_inputs(spark, root))


def cast_string(spark: SparkSession, root: str) -> DataFrame:
    return P.cast_string(read_inputs(spark, root))


def year_month_bucket(spark: SparkSession, root: str) -> DataFrame:
    return P.year_month_bucket(read_inputs(spark, root))


def repartition_output(spark: SparkSession, root: str) -> DataFrame:
    return P.repartition_output(C.consolidate(read_inputs(spark, root)))


def delivery_completeness_check(spark: SparkSession, root: str) -> DataFrame:
    return V.delivery_completeness_check(read_feed_lines(spark, root), read_drop_manifest(spark, root))


def registry_history(spark: SparkSession, root: str) -> DataFrame:
    return V.registry_history(read_feed_lines(spark, root))


def daily_report_revisions(spark: SparkSession, root: str) -> DataFrame:
    return N.daily_report_revisions(read_inputs(spark, root, with_drop_date=True))


def deduplicated_report(spark: SparkSession, root: str) -> DataFrame:
    return N.deduplicated_report(read_inputs(spark, root))


def activity_around_visits(spark: SparkSession, root: str) -> DataFrame:
    return W.activity_around_visits(read_activities(spark, root), read_health(spark, root))


def holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return H.holdout_accuracy(read_collar_activities(spark, root), read_registry(spark, root))


def nightly_consolidated_refresh(spark: SparkSession, root: str) -> DataFrame:
    inputs, store = read_inputs(spark, root, with_drop_date=True), fresh_path(spark, "consolidated-store")
    for night in REFRESH_NIGHTS:
        T.refresh_consolidated(inputs, store, night)
    return T.read_refreshes(spark, store)


def nightly_figures_refresh(spark: SparkSession, root: str) -> DataFrame:
    inputs, store = read_inputs(spark, root, with_drop_date=True), fresh_path(spark, "figures-store")
    for night in REFRESH_NIGHTS:
        T.refresh_figures(inputs, store, night)
    return T.read_figures(spark, store)


def versioned_report_publish(spark: SparkSession, root: str, first_night: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    inputs, store = read_inputs(spark, root, with_drop_date=True), fresh_path(spark, "report-store")
    early = F.col("drop_date") <= F.lit(first_night)
    T.publish_report_version(PetInputs(inputs.activities.where(early), inputs.health.where(early), inputs.registry), store)
    T.publish_report_version(inputs, store)
    return T.read_report_versions(spark, store)


def entries_as_registered(spark: SparkSession, root: str) -> DataFrame:
    return V.entries_as_registered(read_feed_lines(spark, root))


def figure_source_trace(spark: SparkSession, root: str) -> DataFrame:
    return V.figure_source_trace(read_feed_lines(spark, root), read_registry(spark, root))


def inactivity_forecast(spark: SparkSession, root: str) -> DataFrame:
    return Q.inactivity_forecast(read_inputs(spark, root, with_drop_date=True))
