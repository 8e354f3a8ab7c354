"""Results that each night's rows keep current, without reading earlier nights again.

Every run takes up the nights that arrived since the last one, all at once or
up to a given night, and publishes the new state beside the old one (see
``kennel.sources.versions``). The state names the last night it covers, so a
run that is stopped and started again neither repeats nor skips a night.

* The consolidated table: a night's log rows are joined to the registry and
  stored; registry rows that wait for their pet's first entry are kept apart.
* The report's usage figures: counts add up, and distinct pets and owners are
  kept as sketches that can be merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kennel.functions.cleaning import year_month
from kennel.operators.skew import salted_join
from kennel.plans.consolidate import consolidate, entry_facts, unified_log
from kennel.plans.jobs import ReportPaths, publish_report, write_detail
from kennel.plans.report import figures_long
from kennel.schemas import CONSOLIDATED_SCHEMA, LOG_COLUMNS, REGISTRY_COLUMNS
from kennel.sources.tables import PetInputs
from kennel.sources.versions import publish, read_parts, versions

# Sketches of 2 ** 13 registers estimate distinct numbers with a standard error of 1.1%.
SKETCH_BITS = 13
# Stands for an owner that isn't known; owner ids are positive.
NO_OWNER = -1


def new_nights(inputs: PetInputs, found: list, through: dt.date | None) -> tuple[DataFrame, dt.date | None]:
    """The cleaned log of the nights after the last version, up to ``through``, and the last of these nights."""
    log = unified_log(inputs, keep_drop_date=True)
    if found and found[-1].through:
        log = log.where(F.col("drop_date") > F.lit(found[-1].through))
    if through:
        log = log.where(F.col("drop_date") <= F.lit(through))
    return log, log.agg(F.max("drop_date")).first()[0]


# The consolidated table ----------------------------------------------------------

def refresh_consolidated(inputs: PetInputs, root: str, through: dt.date | None = None) -> None:
    """Bring the consolidated table stored under ``root`` up to date with newly arrived nights."""
    spark = inputs.registry.sparkSession
    found = versions(spark, root)
    log, last = new_nights(inputs, found, through)
    if found and last is None:
        return

    def write(folder: str) -> None:
        registry = inputs.registry.select(*REGISTRY_COLUMNS)
        waiting = spark.read.parquet(f"{found[-1].folder}/waiting") if found else registry
        (salted_join(log.select(*LOG_COLUMNS, "drop_date"), registry, "pet_id")
         .withColumn("year_month", year_month("date")).write.parquet(f"{folder}/entries"))
        firsts = log.where(F.col("pet_id").isNotNull()).groupBy("pet_id").agg(F.min("drop_date").alias("drop_date"))
        (waiting.join(firsts.select("pet_id"), "pet_id", "left_anti").select(*REGISTRY_COLUMNS)
         .write.parquet(f"{folder}/waiting"))
        entries = spark.read.parquet(f"{folder}/entries").groupBy("drop_date").agg(F.count("*").alias("new_entries"))
        met = waiting.join(firsts, "pet_id").groupBy("drop_date").agg(F.count("*").alias("met"))
        (log.select("drop_date").distinct().join(entries, "drop_date", "left").join(met, "drop_date", "left")
         .fillna(0).write.parquet(f"{folder}/nights"))

    publish(spark, root, write, last)


def read_consolidated(spark: SparkSession, root: str) -> DataFrame:
    """The stored consolidated table, with a padding row for every registry row without an entry so far."""
    found = versions(spark, root)
    waiting = spark.read.parquet(f"{found[-1].folder}/waiting")
    both = read_parts(spark, found, "entries").unionByName(waiting, allowMissingColumns=True)
    return both.select(*CONSOLIDATED_SCHEMA.fieldNames())


def read_refreshes(spark: SparkSession, root: str) -> DataFrame:
    """What each night did to the stored table: (drop_date, new_entries, padding_rows, table_rows)."""
    found = versions(spark, root)
    nights = read_parts(spark, found, "nights")
    waiting = spark.read.parquet(f"{found[-1].folder}/waiting").count()
    # There is one row per night.
    later = Window.orderBy(F.desc("drop_date")).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.orderBy("drop_date").rowsBetween(Window.unboundedPreceding, 0)
    padding = F.lit(waiting) + F.coalesce(F.sum("met").over(later), F.lit(0))
    return nights.select("drop_date", "new_entries", padding.alias("padding_rows"),
                         (F.sum("new_entries").over(so_far) + padding).alias("table_rows"))


# Usage figures -------------------------------------------------------------------

def _sketches(pets: Column, owners: Column) -> tuple[Column, ...]:
    return F.sum("entries").alias("entries"), pets.alias("pets"), owners.alias("owners")


def refresh_figures(inputs: PetInputs, root: str, through: dt.date | None = None) -> None:
    """Add newly arrived nights to the figures stored under ``root``, by month and label."""
    spark = inputs.registry.sparkSession
    found = versions(spark, root)
    log, last = new_nights(inputs, found, through)
    if found and last is None:
        return
    facts = entry_facts(inputs, log=log, log_by=["year_month", "activity_type"], registry_by=["owner_id"])
    figures = facts.groupBy("year_month", "activity_type").agg(*_sketches(
        F.hll_sketch_agg("pet_id", SKETCH_BITS), F.hll_sketch_agg(F.coalesce("owner_id", F.lit(NO_OWNER)), SKETCH_BITS)))
    if found:
        figures = figures.unionByName(spark.read.parquet(f"{found[-1].folder}/figures")).groupBy(
            "year_month", "activity_type").agg(*_sketches(F.hll_union_agg("pets"), F.hll_union_agg("owners")))
    publish(spark, root, lambda folder: figures.write.parquet(f"{folder}/figures"), last)


def read_figures(spark: SparkSession, root: str) -> DataFrame:
    """Entries, active pets and active owners per month, year and label, and of all entries.

    Returns (series, category, entries, active_pets, active_owners); the last two are estimates.
    """
    stored = spark.read.parquet(f"{versions(spark, root)[-1].folder}/figures")
    categories = {"month": F.col("year_month"), "year": F.substring("year_month", 1, 4), "activity": F.col("activity_type")}
    rows = stored.select(F.explode(F.array(*(F.struct(F.lit(s).alias("series"), c.alias("category")) for s, c in categories.items())))
                         .alias("of"), "entries", "pets", "owners")
    merged = _sketches(F.hll_union_agg("pets"), F.hll_union_agg("owners"))
    rows = rows.groupBy("of.series", "of.category").agg(*merged).unionByName(
        stored.agg(*merged).select(F.lit("all").alias("series"), F.lit(None).cast("string").alias("category"), "*"))
    distinct = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")
    return rows.select("series", "category", F.coalesce("entries", F.lit(0)).alias("entries"),
                       distinct("pets").alias("active_pets"), distinct("owners").alias("active_owners"))


# The whole report ----------------------------------------------------------------

def publish_report_version(inputs: PetInputs, root: str) -> int:
    """Publish detail, summary and series of a report as one new version; returns its number."""
    def write(folder: str) -> None:
        paths = ReportPaths(folder)
        publish_report(write_detail(consolidate(inputs), paths.detail), paths)

    return publish(inputs.registry.sparkSession, root, write).version


def read_report_versions(spark: SparkSession, root: str) -> DataFrame:
    """The figures of every published report: (version, is_current, sheet, series, category, value)."""
    found = versions(spark, root)
    parts = [figures_long(spark.read.parquet(ReportPaths(v.folder).summary), spark.read.parquet(ReportPaths(v.folder).series))
             .select(F.lit(v.version).cast("long").alias("version"), F.lit(v is found[-1]).alias("is_current"), "*") for v in found]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
