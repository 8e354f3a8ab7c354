"""How far late and repeated rows change the report's figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.functions.cleaning import clean_label, year_month
from kennel.plans.consolidate import entry_facts, stack_logs, unified_log
from kennel.plans.report import SERIES_ENTRIES_BY_ACTIVITY, SERIES_ENTRIES_BY_MONTH
from kennel.sources.tables import PetInputs


def daily_report_revisions(inputs: PetInputs) -> DataFrame:
    """Each day's reported total as known on every night that added to it.

    Returns (date, drop_date, revision, new_entries, entries): the entries that
    a night brought for a day, and the day's total with them. An entry is a row
    of the consolidated table, so a pet listed twice counts twice.
    """
    log = unified_log(inputs, keep_drop_date=True).where(F.col("date").isNotNull())
    nights = (entry_facts(inputs, log=log, log_by=["date", "drop_date"]).groupBy("date", "drop_date")
              .agg(F.sum("entries").alias("new_entries")))
    # A window holds one day's nights.
    so_far = Window.partitionBy("date").orderBy("drop_date")
    return nights.select("date", "drop_date", F.row_number().over(so_far).cast("long").alias("revision"), "new_entries",
                         F.sum("new_entries").over(so_far).alias("entries"))


def deduplicated_report(inputs: PetInputs) -> DataFrame:
    """Entries per month and per label as reported, and without repeats: (series, category, reported, deduplicated).

    Log rows that are equal as logged, whenever they arrived, are one entry, and
    an entry counts once however often its pet is listed.

    The log is read once. Its distinct entries are counted per pet, month and
    label before they meet the registry, so a pet that holds much of the log adds
    few rows to the join.
    """
    log = stack_logs(inputs.activities, inputs.health, keep_source=True).where(F.col("pet_id").isNotNull())
    entries = log.groupBy(*log.columns).agg(F.count("*").alias("rows"))
    per_pet = entries.groupBy("pet_id", year_month("date").alias("year_month"), clean_label("activity_type").alias("label")).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("distinct_rows"))
    listed = inputs.registry.groupBy("pet_id").agg(F.count("*").alias("listed"))
    by_month = F.grouping_id() == 1
    return (per_pet.join(listed, "pet_id").groupingSets([["year_month"], ["label"]], "year_month", "label")
            .agg(F.when(by_month, SERIES_ENTRIES_BY_MONTH).otherwise(SERIES_ENTRIES_BY_ACTIVITY).alias("series"),
                 F.when(by_month, F.col("year_month")).otherwise(F.col("label")).alias("category"),
                 F.sum(F.col("rows") * F.col("listed")).alias("reported"), F.sum("distinct_rows").alias("deduplicated"))
            .select("series", "category", "reported", "deduplicated"))
