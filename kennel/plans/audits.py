"""Audits of what the job does silently: gates as figures, label mapping,
dropped and duplicated entries, registry conflicts, missing-value spellings,
unknown labels, implausible and late dates, duration readability.

Every audit aggregates before it joins: per-group counts are computed with
map-side partial aggregation, so a pet or row holding a large share of the
log is reduced to one partial row per task before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.functions.cleaning import (ALLOWED_LABELS, DURATION_SENTINEL, clean_label,
                                       numeric_minutes)
from kennel.operators.metrics import distinct_count
from kennel.operators.quality import gate_counts
from kennel.plans.consolidate import SOURCE_ACTIVITY, consolidate_log, stack_logs, unified_log
from kennel.schemas import GATE_COLUMNS
from kennel.sources.tables import PetInputs

# Service period of the app; dates outside it cannot be right.
SERVICE_FIRST_DAY = dt.date(2022, 1, 1)
SERVICE_LAST_DAY = dt.date(2024, 12, 31)


def gate_violation_counts(inputs: PetInputs) -> DataFrame:
    """NULL counts in each input's required column."""
    return gate_counts([
        (inputs.activities, "pet_activities", GATE_COLUMNS["pet_activities"]),
        (inputs.health, "pet_health", GATE_COLUMNS["pet_health"]),
        (inputs.registry, "users", GATE_COLUMNS["users"]),
    ])


def schema_describe(df: DataFrame) -> DataFrame:
    """A table's schema as rows (position, name, type, nullable)."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
            for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()), T.StructField("nullable", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def consolidated_schema_rows(inputs: PetInputs) -> DataFrame:
    """``schema_describe`` of the consolidated table as its inputs give it; the join is planned, not run."""
    return schema_describe(consolidate_log(unified_log(inputs), inputs.registry, hot=None))


def activity_label_cleaning(activities: DataFrame) -> DataFrame:
    """Every raw activity label with its cleaned label and row count."""
    counts = activities.groupBy(F.col("activity_type").alias("raw_label")).agg(
        F.count(F.lit(1)).alias("rows"))
    clean = clean_label("raw_label")
    return counts.select(
        "raw_label", clean.alias("clean_label"), "rows",
        (F.col("raw_label").isNull() | (clean != F.col("raw_label"))).alias("changed"))


def _raw_log(inputs: PetInputs) -> DataFrame:
    """Both logs uncleaned, with source and (when read) drop_date."""
    keep_drop = "drop_date" in inputs.activities.columns
    return stack_logs(inputs.activities, inputs.health, keep_source=True, keep_drop_date=keep_drop)


def orphan_event_audit(inputs: PetInputs) -> DataFrame:
    """Log rows the registry join drops: NULL pet id or unregistered pet."""
    per_pet = _raw_log(inputs).groupBy("source", "pet_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    registered = inputs.registry.select("pet_id").where(F.col("pet_id").isNotNull()).distinct()
    orphans = per_pet.join(registered, "pet_id", "left_anti")
    return orphans.select(
        "source", "pet_id",
        F.when(F.col("pet_id").isNull(), F.lit("no_pet_id")).otherwise(F.lit("unregistered"))
        .alias("reason"),
        "rows", "first_date", "last_date")


def pets_without_events(inputs: PetInputs) -> DataFrame:
    """Registered pets with no log entry, with their padding-row count."""
    per_pet = (inputs.registry.where(F.col("pet_id").isNotNull()).groupBy("pet_id")
               .agg(F.count(F.lit(1)).alias("registry_rows"),
                    distinct_count("owner_id").alias("owners")))
    logged = (inputs.activities.select("pet_id").unionByName(inputs.health.select("pet_id"))
              .where(F.col("pet_id").isNotNull()).distinct())
    return per_pet.join(logged, "pet_id", "left_anti").select(
        "pet_id", "registry_rows", F.col("owners").cast("long").alias("owners"))


def duplicate_event_audit(inputs: PetInputs) -> DataFrame:
    """Groups of two or more equal raw log rows within a source."""
    log = _raw_log(inputs)
    keys = ["source", "pet_id", "date", "activity_type", "duration_minutes", "issue", "resolution"]
    grouped = log.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                                     F.count_distinct("drop_date").alias("nights"))
    return grouped.where(F.col("copies") >= 2).select(*keys, "copies", "nights")


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Pets listed more than once in the registry."""
    whole = (registry.where(F.col("pet_id").isNotNull())
             .groupBy("owner_id", "pet_id", "owner_age_group", "pet_type")
             .agg(F.count(F.lit(1)).alias("n")))
    per_pet = whole.groupBy("pet_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        distinct_count("owner_id").alias("owners"),
        distinct_count("pet_type").alias("pet_types"))
    return per_pet.where(F.col("rows") >= 2).select(
        "pet_id", F.col("rows").cast("long").alias("rows"),
        F.col("owners").cast("long").alias("owners"),
        F.col("pet_types").cast("long").alias("pet_types"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"))


def _column_scorecard(df: DataFrame, table: str) -> DataFrame:
    """One aggregate pass over ``df`` giving a row per column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs += [F.count_if(c == "").alias(f"{f.name}__empty"),
                     F.count_if(c == DURATION_SENTINEL).alias(f"{f.name}__dash"),
                     F.count_if(c.rlike(r"(?U)^\s|\s$")).alias(f"{f.name}__blank_padded")]
    wide = df.agg(*aggs)
    parts = []
    for f in df.schema.fields:
        is_str = isinstance(f.dataType, T.StringType)

        def pick(metric, name=f.name, is_str=is_str):
            if metric == "nulls" or is_str:
                return F.col(f"{name}__{metric}").cast("long")
            return F.lit(0).cast("long")
        parts.append(F.struct(F.lit(f.name).alias("column_name"),
                              *[pick(m).alias(m) for m in ("nulls", "empty", "dash",
                                                            "blank_padded")]))
    return (wide.select(F.col("rows").cast("long").alias("rows"),
                        F.explode(F.array(*parts)).alias("s"))
            .select(F.lit(table).alias("table_name"), "s.column_name", "rows",
                    "s.nulls", "s.empty", "s.dash", "s.blank_padded"))


def data_quality_scorecard(inputs: PetInputs) -> DataFrame:
    """Per input column: NULL, '' and '-' counts, and blank-padded strings."""
    return (_column_scorecard(inputs.registry, "users")
            .unionByName(_column_scorecard(inputs.activities, "pet_activities"))
            .unionByName(_column_scorecard(inputs.health, "pet_health")))


def unknown_label_audit(inputs: PetInputs) -> DataFrame:
    """Cleaned labels outside the allowed set, with rows and distinct pets."""
    log = unified_log(inputs)
    return (log.where(~F.col("activity_type").isin(*ALLOWED_LABELS))
            .groupBy("activity_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("pet_id").alias("pets")))


def implausible_dates(inputs: PetInputs, first_day: dt.date = SERVICE_FIRST_DAY,
                      last_day: dt.date = SERVICE_LAST_DAY) -> DataFrame:
    """Entries dated outside the service period or after their arrival night."""
    log = _raw_log(inputs)
    d = F.col("date")
    reason = (F.when(d < F.lit(first_day), F.lit("before_period"))
              .when(d > F.lit(last_day), F.lit("after_period"))
              .when(d > F.col("drop_date"), F.lit("after_arrival")))
    return (log.select("source", reason.alias("reason"), F.year(d).alias("year"))
            .where(F.col("reason").isNotNull())
            .groupBy("source", "reason", "year").agg(F.count(F.lit(1)).alias("rows")))


def late_arrival_report(inputs: PetInputs, late_after_days: int = 1) -> DataFrame:
    """Per arrival night and source: rows, late rows, largest lag, oldest late day."""
    log = _raw_log(inputs)
    lag = F.datediff(F.col("drop_date"), F.col("date"))
    late = F.col("date").isNotNull() & (lag > late_after_days)
    return (log.groupBy("drop_date", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
        F.min(F.when(late, F.col("date"))).alias("oldest_date")))


def duration_numeric(inputs: PetInputs) -> DataFrame:
    """Each distinct cleaned duration text with its numeric reading and rows."""
    log = unified_log(inputs)
    return (log.groupBy("duration_minutes").agg(F.count(F.lit(1)).alias("rows"))
            .select("duration_minutes", numeric_minutes("duration_minutes").alias("minutes"),
                    "rows"))


def duration_stats_by_activity(inputs: PetInputs) -> DataFrame:
    """Per cleaned activity label: missing, numeric and unreadable durations."""
    log = unified_log(inputs, keep_source=True).where(F.col("source") == SOURCE_ACTIVITY)
    minutes = numeric_minutes("duration_minutes")
    stats = log.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("duration_minutes").isNull()).cast("long").alias("missing"),
        F.count(minutes).alias("numeric"),
        F.min(minutes).alias("min_minutes"), F.max(minutes).alias("max_minutes"),
        F.avg(minutes).alias("mean_minutes"))
    return stats.select(
        "activity_type", "rows", "missing", "numeric",
        (F.col("rows") - F.col("missing") - F.col("numeric")).alias("unreadable"),
        "min_minutes", "max_minutes", "mean_minutes")



def input_overview(inputs: PetInputs) -> DataFrame:
    """Per input: rows read, its gate column and that column's NULL count."""
    parts = []
    for df, table in ((inputs.activities, "pet_activities"), (inputs.health, "pet_health"),
                      (inputs.registry, "users")):
        column = GATE_COLUMNS[table]
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col(column).isNull()).alias("violations"))
                     .select(F.lit(table).alias("table_name"), "rows", F.lit(column)
                             .alias("gate_column"), F.col("violations").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gate_column_nulls(inputs: PetInputs) -> DataFrame:
    """``input_overview`` as one row per gate column: (table_name, column_name, rows, nulls)."""
    return input_overview(inputs).select("table_name", F.col("gate_column").alias("column_name"), "rows",
                                         F.col("violations").alias("nulls"))


def registry_type_normalisation(registry: DataFrame) -> DataFrame:
    """Each raw pet_type spelling with its folded form, rows, distinct pets and sibling spellings.

    The report groups pet types exactly as written, so 'Cat' and 'Cat ' are
    separate categories. This audit folds each spelling (blanks trimmed,
    lower case) and counts how many raw spellings share that folded form,
    so a user sees which categories would merge under case-insensitive
    cleaning. A NULL type is its own row with a NULL folded form.
    """
    folded = F.lower(F.trim("pet_type"))
    counts = (registry.groupBy("pet_type")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("pet_id").alias("pets"))
              .withColumn("folded_type", folded))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded_type"))
    return counts.select("pet_type", "folded_type", "rows", "pets",
                         spellings.alias("spellings"))
