"""The consolidated table and the pre-aggregated facts the report reads.

``unified_log`` stacks the activity and health logs by column name and applies
the five cleaning rules, in this order:

1. a NULL ``activity_type`` becomes 'Health' (every health visit has none);
2. exactly 'Walk', 'Play', 'Rest' become 'Walking', 'Playing', 'Resting';
3. a duration of '-' becomes NULL;
4. a row labelled exactly 'Health' gets duration '0';
5. NULL ``issue`` and ``resolution`` become ''.

``consolidate`` joins every registry row to its pet's cleaned entries and adds
a 'yyyy-MM' month key. Log rows with a NULL or unregistered pet vanish,
repeated registry rows repeat their pet's entries, and a registry row whose
pet has no entry yields one padding row with NULL log columns.

Most report figures are counts over the consolidated table grouped by a few
columns. ``entry_facts`` computes them without building the full table: the
log is first aggregated per (pet_id, group columns), which collapses a hot
pet's millions of rows into a handful before any shuffle, and only those
partial counts are joined to the registry. The count of consolidated rows in
a group is the sum over registry rows of the matching partial counts, which
is exactly what the full join would produce.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.functions.cleaning import blank_if_null, clean_duration, clean_label, year_month
from kennel.operators.combine import left_join_preserving, union_by_name
from kennel.schemas import CONSOLIDATED_COLUMNS, LOG_COLUMNS
from kennel.sources.tables import PetInputs

SOURCE_ACTIVITY = "activity"
SOURCE_HEALTH = "health"


def stack_logs(activities: DataFrame, health: DataFrame, keep_source: bool = False,
               keep_drop_date: bool = False) -> DataFrame:
    """Both logs as one table, health first, matched by column name.

    Health rows take ``date`` from ``visit_date`` and have NULL label and
    duration; activity rows have NULL issue and resolution.
    """
    extra = ["drop_date"] if keep_drop_date else []
    h = health.select("pet_id", F.col("visit_date").alias("date"), "issue", "resolution", *extra)
    a = activities.select("pet_id", "date", "activity_type", "duration_minutes", *extra)
    if keep_source:
        h = h.withColumn("source", F.lit(SOURCE_HEALTH))
        a = a.withColumn("source", F.lit(SOURCE_ACTIVITY))
    return union_by_name(h, a)


def clean_log(log: DataFrame) -> DataFrame:
    """Apply the five cleaning rules; other columns pass through."""
    label = clean_label("activity_type")
    return log.withColumns({
        "activity_type": label,
        "duration_minutes": clean_duration("duration_minutes", label),
        "issue": blank_if_null("issue"),
        "resolution": blank_if_null("resolution"),
    })


def unified_log(inputs: PetInputs, keep_source: bool = False,
                keep_drop_date: bool = False) -> DataFrame:
    """The cleaned unified log, before any registry join."""
    return clean_log(stack_logs(inputs.activities, inputs.health, keep_source, keep_drop_date))


def unified_event_log(inputs: PetInputs) -> DataFrame:
    """The cleaned unified log with its source and arrival night."""
    log = unified_log(inputs, keep_source=True, keep_drop_date=True)
    return log.select("source", *LOG_COLUMNS, "drop_date")


def consolidate_log(log: DataFrame, registry: DataFrame, hot: DataFrame | None | bool = True) -> DataFrame:
    """Join an already cleaned log to the registry and add ``year_month``; ``hot`` is as in ``salted_join``."""
    log = log.select(*LOG_COLUMNS)
    joined = left_join_preserving(registry, log, "pet_id", LOG_COLUMNS[1:], hot)
    return (joined.withColumn("year_month", year_month("date"))
            .select(*CONSOLIDATED_COLUMNS))


def consolidate(inputs: PetInputs) -> DataFrame:
    """The consolidated table: one row per registry row and matching entry,
    plus one padding row per registry row without entries."""
    return consolidate_log(unified_log(inputs), inputs.registry)


def entry_facts(inputs: PetInputs, log_by: Iterable[str | Column] = (),
                registry_by: Iterable[str] = (), measures: dict[str, Column] | None = None,
                log: DataFrame | None = None, include_padding: bool = False,
                per_registry_row: bool = True, width: int | None = None) -> DataFrame:
    """Consolidated-row counts at the grain (registry row, log group).

    Returns one row per registry row and group of its pet's cleaned entries,
    with columns ``pet_id``, the ``log_by`` groups, the ``registry_by``
    columns, ``entries`` (the number of consolidated rows represented) and any
    extra ``measures`` (additive aggregates over the group's log rows, such
    as counts or a sum of minutes; like ``entries`` they are multiplied by
    the number of registry rows of the pet with those registry values).
    Summing ``entries`` over any grouping gives the consolidated row count of
    that grouping. With ``include_padding``, padding rows are added with NULL
    log groups and ``entries`` equal to the number of registry rows they
    stand for.

    With ``per_registry_row=False`` the log groups are only restricted to
    registered pets (a semi join), so each log row counts once however often
    its pet is registered; ``registry_by`` must then be empty.

    ``width`` is for groups that are nearly as many as the log rows, such as
    days: counting before the shuffle then gains little, and the rows are dealt
    to so many tasks by pet and group instead, and joined in as many.
    """
    log = unified_log(inputs) if log is None else log
    if "year_month" not in log.columns:
        log = log.withColumn("year_month", year_month("date"))
    log_by = [F.col(c) if isinstance(c, str) else c for c in log_by]
    measures = dict(measures or {})
    aggs = [F.count(F.lit(1)).alias("entries")] + [m.alias(n) for n, m in measures.items()]
    log = log.where(F.col("pet_id").isNotNull())
    if width:
        log = log.repartition(width, "pet_id", *log_by)
    per_pet = log.groupBy(F.col("pet_id"), *log_by).agg(*aggs)
    if not per_registry_row:
        if registry_by or include_padding:
            raise ValueError("registry columns and padding need per_registry_row=True")
        registered = inputs.registry.select("pet_id").where(F.col("pet_id").isNotNull()).distinct()
        return per_pet.join(registered, "pet_id", "left_semi")
    registry_by = list(registry_by)
    # Both sides are pre-aggregated: a pet contributes one row per log group
    # and one row per distinct registry combination (with its multiplicity),
    # so neither a pet with many entries nor one listed many times makes the
    # join carry per-row work.
    registry = (inputs.registry.where(F.col("pet_id").isNotNull())
                .groupBy("pet_id", *registry_by).agg(F.count(F.lit(1)).alias("_listed")))
    facts = per_pet.join(registry.repartition(width, "pet_id") if width else registry, "pet_id")
    scaled = {n: F.col(n) * F.col("_listed") for n in ["entries", *measures]}
    facts = facts.withColumns(scaled).drop("_listed")
    if include_padding:
        group_names = [c for c in per_pet.columns if c not in ("pet_id", "entries", *measures)]
        pets_with_entries = per_pet.select("pet_id").distinct()
        padding = (registry.join(pets_with_entries, "pet_id", "left_anti")
                   .unionByName(inputs.registry.where(F.col("pet_id").isNull())
                                .groupBy("pet_id", *registry_by)
                                .agg(F.count(F.lit(1)).alias("_listed")))
                   .withColumnRenamed("_listed", "entries"))
        for name in group_names:
            padding = padding.withColumn(name, F.lit(None).cast(per_pet.schema[name].dataType))
        for name in measures:
            padding = padding.withColumn(name, F.lit(None).cast(per_pet.schema[name].dataType))
        facts = facts.unionByName(padding)
    return facts
