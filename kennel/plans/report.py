"""The management report: headline figures and the four chart tables.

The summary and the two registry charts (pets per type, owners per age band)
depend only on registry columns. Every registry row appears in the
consolidated table and those columns come unchanged from the registry, so
they are computed from the registry alone; Spark never builds the join for
them. The entry charts (per month, per activity label) count consolidated
rows and are computed from the pre-aggregated ``entry_facts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.operators.metrics import distinct_count, distinct_pairs_count
from kennel.plans.consolidate import entry_facts
from kennel.sources.tables import PetInputs

SERIES_PETS_BY_TYPE = "pets_by_type"
SERIES_OWNERS_BY_AGE = "owners_by_age_group"
SERIES_ENTRIES_BY_MONTH = "entries_by_month"
SERIES_ENTRIES_BY_ACTIVITY = "entries_by_activity"


def summary_kpis(inputs: PetInputs) -> DataFrame:
    """Rows ('number_of_owners', n) and ('number_of_pets', n).

    Distinct owner ids count a NULL owner as one value; distinct pet ids
    include pets without entries (and a NULL id as one value, as a plain
    distinct does).
    """
    figures = inputs.registry.agg(
        distinct_count("owner_id").alias("number_of_owners"),
        distinct_count("pet_id").alias("number_of_pets"))
    return (figures.unpivot([], ["number_of_owners", "number_of_pets"], "metric", "value")
            .select("metric", F.col("value").cast("long").alias("value")))


def pets_by_type(inputs: PetInputs) -> DataFrame:
    """Distinct pets per pet type; a pet under two types counts in both."""
    return distinct_pairs_count(inputs.registry, "pet_id", "pet_type")


def owners_by_age_group(inputs: PetInputs) -> DataFrame:
    """Distinct owners per age band; NULL owner and NULL band are values."""
    return distinct_pairs_count(inputs.registry, "owner_id", "owner_age_group")


def pet_type_share(inputs: PetInputs) -> DataFrame:
    """Each type's count and its fraction of the sum of all type counts.

    The window spans the pets-per-type table, one row per distinct type
    spelling, not the data.
    """
    from pyspark.sql import Window
    counts = pets_by_type(inputs)
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("pet_type", "count", (F.col("count") / total).alias("share"))


def _entry_counts(inputs: PetInputs, column: str) -> DataFrame:
    facts = entry_facts(inputs, log_by=[column], include_padding=True)
    return facts.groupBy(column).agg(F.sum("entries").alias("count"))


def entries_by_month(inputs: PetInputs) -> DataFrame:
    """Consolidated rows per year-month, ascending with the NULL group first."""
    return _entry_counts(inputs, "year_month").orderBy(F.col("year_month").asc_nulls_first())


def entries_by_activity(inputs: PetInputs) -> DataFrame:
    """Consolidated rows per activity label; padding rows form the NULL group."""
    return _entry_counts(inputs, "activity_type")


def entry_chart_tables(inputs: PetInputs) -> DataFrame:
    """Both entry charts from one pass: grouping sets over (month) and (label).

    Returns (series, category, count).
    """
    facts = entry_facts(inputs, log_by=["year_month", "activity_type"], include_padding=True)
    grouped = (facts.groupingSets([["year_month"], ["activity_type"]], "year_month", "activity_type")
               .agg(F.sum("entries").alias("count"), F.grouping_id().alias("gid")))
    # grouping_id is 1 when activity_type is aggregated away (month series).
    return grouped.select(
        F.when(F.col("gid") == 1, F.lit(SERIES_ENTRIES_BY_MONTH))
        .otherwise(F.lit(SERIES_ENTRIES_BY_ACTIVITY)).alias("series"),
        F.when(F.col("gid") == 1, F.col("year_month"))
        .otherwise(F.col("activity_type")).alias("category"),
        F.col("count").cast("long").alias("count"))


def chart_series(inputs: PetInputs) -> DataFrame:
    """The four chart tables as one long table (series, category, count)."""
    pets = pets_by_type(inputs).select(F.lit(SERIES_PETS_BY_TYPE).alias("series"),
                                       F.col("pet_type").alias("category"), "count")
    owners = owners_by_age_group(inputs).select(F.lit(SERIES_OWNERS_BY_AGE).alias("series"),
                                                F.col("owner_age_group").alias("category"), "count")
    return pets.unionByName(owners).unionByName(entry_chart_tables(inputs))


def monthly_entries_by_activity(inputs: PetInputs) -> DataFrame:
    """Entries per (year_month, activity_type), padding rows excluded."""
    facts = entry_facts(inputs, log_by=["year_month", "activity_type"])
    return (facts.groupBy("year_month", "activity_type")
            .agg(F.sum("entries").cast("long").alias("count")))


# Figures over an already built consolidated table ------------------------------

def summary_of_table(consolidated: DataFrame) -> DataFrame:
    """``summary_kpis`` computed from consolidated rows (for traceable reports)."""
    figures = consolidated.agg(
        distinct_count("owner_id").alias("number_of_owners"),
        distinct_count("pet_id").alias("number_of_pets"))
    return (figures.unpivot([], ["number_of_owners", "number_of_pets"], "metric", "value")
            .select("metric", F.col("value").cast("long").alias("value")))


def chart_series_of_table(consolidated: DataFrame) -> DataFrame:
    """``chart_series`` computed from consolidated rows.

    The two entry charts share one pass (grouping sets); the two registry
    charts count distinct pairs.
    """
    pets = distinct_pairs_count(consolidated, "pet_id", "pet_type").select(
        F.lit(SERIES_PETS_BY_TYPE).alias("series"), F.col("pet_type").alias("category"), "count")
    owners = distinct_pairs_count(consolidated, "owner_id", "owner_age_group").select(
        F.lit(SERIES_OWNERS_BY_AGE).alias("series"), F.col("owner_age_group").alias("category"),
        "count")
    grouped = (consolidated.groupingSets([["year_month"], ["activity_type"]], "year_month",
                                         "activity_type")
               .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("gid")))
    entries = grouped.select(
        F.when(F.col("gid") == 1, F.lit(SERIES_ENTRIES_BY_MONTH))
        .otherwise(F.lit(SERIES_ENTRIES_BY_ACTIVITY)).alias("series"),
        F.when(F.col("gid") == 1, F.col("year_month"))
        .otherwise(F.col("activity_type")).alias("category"), "count")
    return pets.unionByName(owners).unionByName(entries)


def figures_long(summary: DataFrame, series: DataFrame) -> DataFrame:
    """Summary and chart rows as one table (sheet, series, category, value)."""
    return (summary.select(F.lit("summary").alias("sheet"), F.col("metric").alias("series"),
                           F.lit(None).cast("string").alias("category"), "value")
            .unionByName(series.select(F.lit("series").alias("sheet"), "series", "category",
                                       F.col("count").alias("value"))))
