"""Each step of the nightly job on its own, over the input tables.

These expose the job's individual operations (projection, renaming, the
cleaning expressions, gates, the registry join, counts, sorting, the date
functions behind the month key) as standalone results, so each one can be
inspected and checked by itself. They use the same expressions as the
composite job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.functions.cleaning import (CANONICAL_LABELS, DURATION_SENTINEL, HEALTH_DURATION,
                                       HEALTH_LABEL, canonical_label, conditional_override,
                                       default_label, sentinel_to_null, year_month)
from kennel.operators.combine import left_join_preserving
from kennel.operators.metrics import distinct_count, group_count
from kennel.operators.quality import null_count
from kennel.plans.consolidate import consolidate, stack_logs, unified_log
from kennel.schemas import GATE_COLUMNS, LOG_COLUMNS
from kennel.sources.tables import PetInputs


def project_columns(inputs: PetInputs) -> DataFrame:
    """The consolidated table kept to three columns, in a chosen order."""
    return consolidate(inputs).select("year_month", "pet_id", "activity_type")


def rename_columns(inputs: PetInputs) -> DataFrame:
    """Health visits with ``visit_date`` renamed to ``date``; renaming an
    absent column is a no-op."""
    return inputs.health.withColumnsRenamed({"visit_date": "date", "final_date": "date"})


def derive_columns(inputs: PetInputs) -> DataFrame:
    """Activities with derived month, year and month-key columns."""
    return inputs.activities.withColumns({
        "month": F.lpad(F.month("date").cast("string"), 2, "0"),
        "year": F.year("date"),
        "year_month": year_month("date"),
    })


def filter_is_null(inputs: PetInputs) -> DataFrame:
    """Activity rows without a date (the rows the activity gate counts)."""
    return inputs.activities.where(F.col("date").isNull())


def predicate_equals(inputs: PetInputs) -> DataFrame:
    """Each activity label with an exact, case-sensitive test for 'Walk'
    (NULL for a NULL label)."""
    return inputs.activities.select("activity_type",
                                    (F.col("activity_type") == "Walk").alias("is_walk"))


def case_when(inputs: PetInputs) -> DataFrame:
    """Each activity label through the searched CASE of the label rules."""
    return inputs.activities.select(
        "activity_type", canonical_label(default_label("activity_type")).alias("label"))


def default_label_step(inputs: PetInputs) -> DataFrame:
    """The stacked log with a NULL label replaced by 'Health'."""
    log = stack_logs(inputs.activities, inputs.health)
    return log.withColumn("activity_type", default_label("activity_type", HEALTH_LABEL))


def canonical_labels(inputs: PetInputs) -> DataFrame:
    """Activity labels with the exact short forms replaced by canonical ones."""
    return inputs.activities.replace(CANONICAL_LABELS, subset=["activity_type"])


def sentinel_to_null_step(inputs: PetInputs) -> DataFrame:
    """Activity durations with the dash sentinel turned into NULL."""
    return inputs.activities.withColumn(
        "duration_minutes", sentinel_to_null("duration_minutes", DURATION_SENTINEL))


def conditional_override_step(inputs: PetInputs) -> DataFrame:
    """The stacked log with rows labelled Health given duration '0'."""
    log = stack_logs(inputs.activities, inputs.health).withColumn(
        "activity_type", default_label("activity_type"))
    return log.withColumn("duration_minutes", conditional_override(
        "duration_minutes", F.col("activity_type") == HEALTH_LABEL, HEALTH_DURATION))


def fill_nulls(inputs: PetInputs) -> DataFrame:
    """The stacked log with NULL issue and resolution filled with ''."""
    return stack_logs(inputs.activities, inputs.health).fillna({"issue": "", "resolution": ""})


def gate(inputs: PetInputs, table: str) -> DataFrame:
    """One gate's figure: (table_name, column_name, violations)."""
    df = {"pet_activities": inputs.activities, "pet_health": inputs.health,
          "users": inputs.registry}[table]
    return null_count(df, table, GATE_COLUMNS[table])


def left_join_registry(inputs: PetInputs) -> DataFrame:
    """Registry LEFT JOIN the cleaned log on pet_id, before the month key."""
    log = unified_log(inputs).select(*LOG_COLUMNS)
    joined = left_join_preserving(inputs.registry, log, "pet_id", LOG_COLUMNS[1:])
    return joined.select(*LOG_COLUMNS, "owner_id", "owner_age_group", "pet_type")


def count_rows(inputs: PetInputs) -> DataFrame:
    """Rows per input table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in (("pet_activities", inputs.activities), ("pet_health", inputs.health),
                              ("users", inputs.registry))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def distinct_rows(inputs: PetInputs) -> DataFrame:
    """Distinct (pet_id, pet_type) pairs of the consolidated table."""
    return consolidate(inputs).select("pet_id", "pet_type").distinct()


def group_count_step(inputs: PetInputs) -> DataFrame:
    """Consolidated rows per pet type (rows, not pets)."""
    return group_count(consolidate(inputs), "pet_type")


def owner_count(inputs: PetInputs) -> DataFrame:
    """Distinct owners, a NULL owner counted as one."""
    return inputs.registry.agg(distinct_count("owner_id").cast("long").alias("owners"))


def pet_count(inputs: PetInputs) -> DataFrame:
    """Distinct pets, a NULL pet id counted as one, as a plain distinct does."""
    return inputs.registry.agg(distinct_count("pet_id").cast("long").alias("pets"))


def sort_ascending(inputs: PetInputs) -> DataFrame:
    """The consolidated table ordered by month key, NULL first (a range-
    partitioned distributed sort)."""
    table = consolidate(inputs)
    # Month key first; the remaining columns make the order total.
    rest = [c for c in table.columns if c != "year_month"]
    return table.orderBy(F.col("year_month").asc_nulls_first(),
                         *[F.col(c).asc_nulls_first() for c in rest])


def union_by_name(inputs: PetInputs) -> DataFrame:
    """Health visits (date renamed) and activities stacked by column name."""
    return stack_logs(inputs.activities, inputs.health)


def _month_padded(d: F.Column) -> F.Column:
    return F.lpad(F.month(d).cast("string"), 2, "0")


def date_month(inputs: PetInputs) -> DataFrame:
    """Activity dates with their month number, 1-12."""
    return inputs.activities.select("date", F.month("date").alias("month"))


def date_year(inputs: PetInputs) -> DataFrame:
    """Activity dates with their calendar year."""
    return inputs.activities.select("date", F.year("date").alias("year"))


def string_lpad(inputs: PetInputs) -> DataFrame:
    """Activity dates with the month zero-padded to two characters."""
    return inputs.activities.select("date", _month_padded(F.col("date")).alias("month_padded"))


def string_concat(inputs: PetInputs) -> DataFrame:
    """Activity dates with 'year-month' built by concatenation, NULL when
    any part is NULL."""
    d = F.col("date")
    return inputs.activities.select(
        "date", F.concat(F.year(d).cast("string"), F.lit("-"), _month_padded(d)).alias("concatenated"))


def year_month_bucket(inputs: PetInputs) -> DataFrame:
    """Activity dates with their 'yyyy-MM' month key (four-digit year)."""
    return inputs.activities.select("date", year_month("date").alias("year_month"))


def cast_string(inputs: PetInputs) -> DataFrame:
    """The consolidated label columns cast to string (already strings)."""
    return consolidate(inputs).select(*[F.col(c).cast("string").alias(c)
                                        for c in ("activity_type", "owner_age_group",
                                                  "pet_type")])


def repartition_output(df: DataFrame, partitions: int = 2) -> DataFrame:
    """Rows per output partition after spreading ``df`` round-robin."""
    return (df.repartition(partitions).groupBy(F.spark_partition_id().alias("partition"))
            .agg(F.count(F.lit(1)).alias("rows")))
