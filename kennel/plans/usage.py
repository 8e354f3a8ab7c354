"""Usage analytics over the consolidated table: monthly and daily series,
weekday and age-band mixes, cohorts, trends, anomalies, leaders and
per-pet / per-owner profiles.

All figures start from ``entry_facts`` (log pre-aggregated per pet and group,
then joined to the registry), so the large log is reduced before any join.
Series that look backwards over days (rolling sums, trailing statistics) are
computed by shifting each day's count forward to the days it contributes to
and summing per target day, a fully partitioned aggregate, rather than by a
window over the whole calendar in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.functions.cleaning import HEALTH_LABEL, numeric_minutes
from kennel.operators.metrics import distinct_count
from kennel.operators.skew import width_for
from kennel.plans.consolidate import SOURCE_HEALTH, entry_facts, unified_log
from kennel.sources.tables import PetInputs

FIRST_DAY = dt.date(2022, 1, 1)
LAST_DAY = dt.date(2024, 12, 31)


def _monthly_entries(inputs: PetInputs) -> DataFrame:
    """Non-padding consolidated rows per non-NULL year_month."""
    facts = entry_facts(inputs, log_by=["year_month"])
    return (facts.where(F.col("year_month").isNotNull()).groupBy("year_month")
            .agg(F.sum("entries").cast("long").alias("entries")))


def _daily_entries(inputs: PetInputs) -> DataFrame:
    """Non-padding consolidated rows per non-NULL date."""
    facts = entry_facts(inputs, log_by=["date"])
    return (facts.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.sum("entries").cast("long").alias("entries")))


def monthly_active_pets(inputs: PetInputs) -> DataFrame:
    """Per month: entries, distinct active pets, distinct active owners."""
    log = unified_log(inputs)
    width = width_for(log)
    # One of a pet's owners stands for it, so that no pet is counted twice.
    first = F.col("owner_id").eqNullSafe(F.min("owner_id").over(Window.partitionBy("pet_id")))
    inputs = replace(inputs, registry=inputs.registry.where(F.col("pet_id").isNotNull()).withColumn("first", first))
    facts = entry_facts(inputs, log_by=["year_month"], registry_by=["owner_id", "first"], log=log, width=width)
    owners = (facts.where(F.col("year_month").isNotNull()).repartition(width, "year_month", "owner_id")
              .groupBy("year_month", "owner_id").agg(F.sum("entries").alias("entries"), F.count_if("first").alias("pets")))
    return (owners.groupBy("year_month")
            .agg(F.sum("entries").cast("long").alias("entries"), F.sum("pets").cast("long").alias("active_pets"),
                 F.count(F.lit(1)).alias("active_owners"))
            .orderBy("year_month"))


def daily_entry_counts(inputs: PetInputs) -> DataFrame:
    """Entries and distinct pets per (date, activity_type)."""
    log = unified_log(inputs)
    # A pet has one fact per day and label, so counting facts counts pets.
    facts = entry_facts(inputs, log_by=["date", "activity_type"], log=log, width=width_for(log))
    return (facts.where(F.col("date").isNotNull()).groupBy("date", "activity_type")
            .agg(F.sum("entries").cast("long").alias("count"), F.count("pet_id").alias("pets")))


def weekday_activity_pattern(inputs: PetInputs) -> DataFrame:
    """Entries per (weekday 1=Monday..7=Sunday, label) and share within the weekday."""
    weekday = (F.weekday("date") + 1).alias("weekday")
    facts = entry_facts(inputs, log_by=[weekday, "activity_type"])
    counts = (facts.where(F.col("weekday").isNotNull()).groupBy("weekday", "activity_type")
              .agg(F.sum("entries").cast("long").alias("count")))
    total = F.sum("count").over(Window.partitionBy("weekday"))
    return counts.withColumn("share", F.col("count") / total)


def age_group_activity_mix(inputs: PetInputs) -> DataFrame:
    """Entries per (age band, label) and each label's share within the band."""
    facts = entry_facts(inputs, log_by=["activity_type"], registry_by=["owner_age_group"])
    counts = (facts.groupBy("owner_age_group", "activity_type")
              .agg(F.sum("entries").cast("long").alias("count")))
    total = F.sum("count").over(Window.partitionBy("owner_age_group"))
    return counts.withColumn("share", F.col("count") / total)


def cumulative_monthly_entries(inputs: PetInputs) -> DataFrame:
    """Entries per month and their running total in month order.

    The running window spans the monthly table, one row per calendar month
    present, so its single ordering task is bounded by the calendar.
    """
    monthly = _monthly_entries(inputs)
    running = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow)
    return (monthly.withColumn("cumulative", F.sum("entries").over(running).cast("long"))
            .orderBy("year_month"))


def _month_start(ym: str) -> F.Column:
    return F.to_date(F.concat(F.col(ym), F.lit("-01")), "yyyy-MM-dd")


def month_over_month_change(inputs: PetInputs) -> DataFrame:
    """Entries per month against the calendar month before."""
    monthly = _monthly_entries(inputs)
    prev = monthly.select(
        F.date_format(F.add_months(_month_start("year_month"), 1), "yyyy-MM").alias("year_month"),
        F.col("entries").alias("prev_raw"))
    earliest = F.min("year_month").over(Window.partitionBy())
    joined = (monthly.join(prev, "year_month", "left")
              .withColumn("is_first", F.col("year_month") == earliest))
    prev_entries = F.when(F.col("is_first"), F.lit(None).cast("long")) \
        .otherwise(F.coalesce(F.col("prev_raw"), F.lit(0).cast("long")))
    out = joined.select("year_month", "entries", prev_entries.alias("prev_entries"))
    change = F.col("entries") - F.col("prev_entries")
    return out.select(
        "year_month", "entries", "prev_entries", change.alias("change"),
        F.when(F.col("prev_entries") != 0, change / F.col("prev_entries")).alias("pct_change"))


def _month_index(ym: F.Column) -> F.Column:
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def first_activity_cohorts(inputs: PetInputs) -> DataFrame:
    """Pets by month of first entry and how many are active in later months."""
    pet_months = (entry_facts(inputs, log_by=["year_month"], per_registry_row=False)
                  .where(F.col("year_month").isNotNull()).select("pet_id", "year_month"))
    cohorts = pet_months.groupBy("pet_id").agg(F.min("year_month").alias("cohort_month"))
    active = pet_months.join(cohorts, "pet_id").withColumn(
        "months_since", (_month_index(F.col("year_month"))
                         - _month_index(F.col("cohort_month"))).cast("int"))
    counts = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_pets"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_pets"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size.cast("long"))


def rolling_7day_entries(inputs: PetInputs) -> DataFrame:
    """Entries per day and over the 7 calendar days ending that day."""
    daily = _daily_entries(inputs)
    shifted = (daily.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"),
                            "date", "entries")
               .select(F.date_add("date", F.col("k")).alias("date"), "entries")
               .groupBy("date").agg(F.sum("entries").cast("long").alias("entries_7d")))
    return (daily.join(shifted, "date")
            .select("date", "entries", "entries_7d", (F.col("entries_7d") / 7.0).alias("avg_7d")))


def daily_volume_anomalies(inputs: PetInputs, first_day: dt.date = FIRST_DAY,
                           last_day: dt.date = LAST_DAY, lookback: int = 28,
                           threshold: float = 3.0) -> DataFrame:
    """Days whose entry count is more than ``threshold`` population standard
    deviations from the mean of the ``lookback`` preceding days."""
    spark = inputs.registry.sparkSession
    daily = _daily_entries(inputs).where(F.col("date").between(F.lit(first_day), F.lit(last_day)))
    # Each day's count feeds the statistics of the next `lookback` days.
    trailing = (daily.select(F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("k"),
                             "date", "entries")
                .select(F.date_add("date", F.col("k")).alias("date"), "entries")
                .groupBy("date").agg(F.sum("entries").alias("s"),
                                     F.sum(F.col("entries") * F.col("entries")).alias("ss")))
    start = first_day + dt.timedelta(days=lookback)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last_day))).alias("date"))
    joined = (days.join(daily, "date", "left").join(trailing, "date", "left")
              .select("date", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
                      F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("ss", F.lit(0)).alias("ss")))
    # Exact integer numerator of the variance: n*ss - s^2 = n^2 * var.
    num = F.lit(lookback) * F.col("ss") - F.col("s") * F.col("s")
    mean = F.col("s") / float(lookback)
    sd = F.sqrt(num.cast("double")) / float(lookback)
    z = F.when(num > 0, (F.col("entries") - mean) / sd)
    out = joined.select("date", "entries", mean.alias("mean_28d"), sd.alias("sd_28d"),
                        z.alias("z"))
    return out.where(F.abs(F.col("z")) > threshold)


def monthly_entries_trend(inputs: PetInputs, first_day: dt.date = FIRST_DAY,
                          last_day: dt.date = LAST_DAY, horizon: int = 3) -> DataFrame:
    """Least-squares line through monthly entries, projected ``horizon`` months on.

    The month spine is fixed by the period parameters (36 months plus the
    horizon), so the regression window spans a bounded handful of rows.
    """
    spark = inputs.registry.sparkSession
    months = ((last_day.year - first_day.year) * 12 + last_day.month - first_day.month + 1)
    facts = entry_facts(inputs, log_by=["date"])
    in_period = facts.where(F.col("date").between(F.lit(first_day), F.lit(last_day)))
    t_expr = ((F.year("date") - first_day.year) * 12 + F.month("date") - first_day.month)
    monthly = (in_period.groupBy(t_expr.alias("t"))
               .agg(F.sum("entries").cast("long").alias("y")))
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(months + horizon - 1))).alias("t"))
    observed = F.col("t") < months
    joined = spine.join(monthly, "t", "left").select(
        "t", F.when(observed, F.coalesce(F.col("y"), F.lit(0).cast("long"))).alias("actual"))
    w = Window.partitionBy()
    train_t = F.when(observed, F.col("t").cast("double"))
    slope = F.regr_slope(F.col("actual").cast("double"), train_t).over(w)
    intercept = F.regr_intercept(F.col("actual").cast("double"), train_t).over(w)
    return joined.select(
        F.date_format(F.add_months(F.lit(first_day), F.col("t")), "yyyy-MM").alias("year_month"),
        F.col("t").cast("int").alias("t"), "actual",
        (intercept + slope * F.col("t")).alias("fitted"))


def top_active_pets(inputs: PetInputs, k: int = 10) -> DataFrame:
    """Pets ranked by entries (rank = 1 + pets with more), all with rank <= k.

    Each task keeps only its own leaders before they are ranked together.
    """
    facts = entry_facts(inputs, registry_by=["owner_id", "pet_type"])
    per_pet = facts.groupBy("pet_id").agg(
        F.sum("entries").cast("long").alias("entries"),
        distinct_count("owner_id").cast("long").alias("owners"),
        F.min("pet_type").alias("pet_type"))
    return (per_pet.withColumn("rank", F.rank().over(Window.orderBy(F.col("entries").desc())))
            .where(F.col("rank") <= k).select("rank", "pet_id", "entries", "owners", "pet_type"))


def owner_portfolio(inputs: PetInputs) -> DataFrame:
    """Per owner (NULL owner one row): pets, their types, entries, last date."""
    per_pet = (unified_log(inputs).where(F.col("pet_id").isNotNull()).groupBy("pet_id")
               .agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("last")))
    rows = inputs.registry.select("owner_id", "pet_id", "pet_type").join(
        per_pet, "pet_id", "left")
    types = F.array_sort(F.collect_set("pet_type"))
    out = rows.groupBy("owner_id").agg(
        F.count_distinct("pet_id").alias("pets"), types.alias("types"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("entries"),
        F.max("last").alias("last_date"))
    return out.select(
        "owner_id", "pets",
        F.when(F.size("types") > 0, F.array_join("types", ",")).alias("pet_types"),
        "entries", "last_date")


def activity_minutes_by_pet_type(inputs: PetInputs) -> DataFrame:
    """Entries, timed entries, total and mean numeric minutes per (type, label)."""
    log = unified_log(inputs).where(F.col("activity_type") != HEALTH_LABEL)
    minutes = numeric_minutes("duration_minutes")
    facts = entry_facts(inputs, log=log, log_by=["activity_type"], registry_by=["pet_type"],
                        measures={"timed": F.count(minutes), "total": F.sum(minutes)})
    out = facts.groupBy("pet_type", "activity_type").agg(
        F.sum("entries").cast("long").alias("entries"),
        F.sum("timed").cast("long").alias("timed"),
        F.sum("total").alias("total_minutes"))
    return out.select("pet_type", "activity_type", "entries", "timed",
                      F.when(F.col("timed") > 0, F.col("total_minutes")).alias("total_minutes"),
                      F.when(F.col("timed") > 0, F.col("total_minutes") / F.col("timed"))
                      .alias("avg_minutes"))


def inactive_pets(inputs: PetInputs, as_of: dt.date = LAST_DAY, quiet_days: int = 90) -> DataFrame:
    """Registered pets with no entry in the ``quiet_days`` days up to ``as_of``."""
    last = (unified_log(inputs).where(F.col("pet_id").isNotNull()
                                      & (F.col("date") <= F.lit(as_of)))
            .groupBy("pet_id").agg(F.max("date").alias("last_date")))
    pets = (inputs.registry.where(F.col("pet_id").isNotNull()).groupBy("pet_id")
            .agg(F.min("pet_type").alias("pet_type")))
    days = F.datediff(F.lit(as_of), F.col("last_date"))
    return (pets.join(last, "pet_id", "left")
            .where(F.col("last_date").isNull() | (days > quiet_days))
            .select("pet_id", "pet_type", "last_date", days.cast("int").alias("days_inactive")))


def pet_activity_profile(inputs: PetInputs) -> DataFrame:
    """Per registered pet: entries per canonical label, health, other, date span."""
    label = F.col("activity_type")
    per_pet = entry_facts(inputs, per_registry_row=False, measures={
        "walking": F.count_if(label == "Walking"), "playing": F.count_if(label == "Playing"),
        "resting": F.count_if(label == "Resting"), "health": F.count_if(label == HEALTH_LABEL),
        "first_date": F.min("date"), "last_date": F.max("date")})
    pets = inputs.registry.select("pet_id").where(F.col("pet_id").isNotNull()).distinct()
    out = pets.join(per_pet, "pet_id", "left")
    counts = ["walking", "playing", "resting", "health"]
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in counts}
    entries = F.coalesce(F.col("entries"), F.lit(0)).cast("long")
    other = entries - z["walking"] - z["playing"] - z["resting"] - z["health"]
    return out.select("pet_id", entries.alias("entries"), *[z[c].alias(c) for c in counts],
                      other.alias("other"), "first_date", "last_date")


def _health_log(inputs: PetInputs) -> DataFrame:
    return unified_log(inputs, keep_source=True).where(F.col("source") == SOURCE_HEALTH)


def health_issue_breakdown(inputs: PetInputs) -> DataFrame:
    """Visits of registered pets per (issue, resolution), blanks for missing."""
    facts = entry_facts(inputs, log=_health_log(inputs), log_by=["issue", "resolution"])
    return facts.groupBy("issue", "resolution").agg(
        F.sum("entries").cast("long").alias("visits"), F.count_distinct("pet_id").alias("pets"))


def health_visits_by_month_and_type(inputs: PetInputs) -> DataFrame:
    """Visits and distinct pets per (visit month, pet type)."""
    facts = entry_facts(inputs, log=_health_log(inputs), log_by=["year_month"],
                        registry_by=["pet_type"])
    return facts.groupBy("year_month", "pet_type").agg(
        F.sum("entries").cast("long").alias("visits"), F.count_distinct("pet_id").alias("pets"))


def household_components(registry: DataFrame) -> DataFrame:
    """Owners grouped into households: linked, directly or through others, by
    sharing a registered pet. household_id is the smallest owner id."""
    from kennel.operators.graph import bipartite_components
    rows = registry.where(F.col("owner_id").isNotNull())
    edges = rows.where(F.col("pet_id").isNotNull()).select("owner_id", "pet_id")
    owners = rows.select("owner_id").distinct()
    labels = bipartite_components(edges, "owner_id", "pet_id")
    households = (owners.join(labels, "owner_id", "left")
                  .select("owner_id", F.coalesce("label", "owner_id").alias("household_id")))
    sizes = households.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_owners"))
    pets = (edges.join(households, "owner_id").groupBy("household_id")
            .agg(F.count_distinct("pet_id").alias("household_pets")))
    return (households.join(sizes, "household_id").join(pets, "household_id", "left")
            .select("owner_id", "household_id", "household_owners",
                    F.coalesce("household_pets", F.lit(0)).cast("long").alias("household_pets")))


def activity_streaks(activities: DataFrame) -> DataFrame:
    """Per pet: distinct active days and its longest run of consecutive days.

    Raw activity rows with a pet and a date count, whatever their label. The
    log is first reduced to distinct (pet, day), dealt by both, so a pet's
    window holds at most its number of calendar days however many rows it logs. Within a run a day minus its rank among the
    pet's days is constant, so runs are a grouping on that value; the longest
    run wins, the earliest one on ties.
    """
    width = width_for(activities)
    days = (activities.where(F.col("pet_id").isNotNull() & F.col("date").isNotNull())
            .select("pet_id", "date").repartition(width, "pet_id", "date").distinct())
    days = days.repartition(width, "pet_id")
    rank = F.row_number().over(Window.partitionBy("pet_id").orderBy("date"))
    runs = (days.withColumn("run", F.date_sub("date", rank))
            .groupBy("pet_id", "run")
            .agg(F.count(F.lit(1)).alias("length"), F.min("date").alias("start")))
    best = F.max(F.struct(F.col("length"), (-F.unix_date("start")).alias("order"),
                          F.col("start")))
    return (runs.groupBy("pet_id")
            .agg(F.sum("length").cast("long").alias("active_days"), best.alias("best"))
            .select("pet_id", "active_days",
                    F.col("best.length").cast("int").alias("longest_streak"),
                    F.col("best.start").alias("streak_start")))


def health_visit_gaps(health: DataFrame) -> DataFrame:
    """Per pet and visit day: visits that day and days since its previous visit day.

    Raw visits with a date count, repeats included. Visits are counted per
    (pet, day) with a partial aggregate before the per-pet window, which then
    spans at most one row per calendar day of a pet. Rows without a pet form
    one group, as a partition on a NULL key does.
    """
    days = (health.where(F.col("visit_date").isNotNull())
            .groupBy("pet_id", "visit_date").agg(F.count(F.lit(1)).alias("visits")))
    prev = F.lag("visit_date").over(Window.partitionBy("pet_id").orderBy("visit_date"))
    return (days.withColumn("prev_visit_date", prev)
            .select("pet_id", "visit_date", "visits", "prev_visit_date",
                    F.datediff("visit_date", "prev_visit_date").cast("int").alias("gap_days")))


def health_followup_intervals(health: DataFrame) -> DataFrame:
    """Per pet, issue and visit day: visits that day and days until the next visit for that issue.

    Measures follow-up care: how long after a visit for an issue the pet is
    seen again for the same issue. Visits need a pet and a date; a NULL issue
    is its own group. Visits are counted per (pet, issue, day) with a partial
    aggregate before the window, so a window spans at most one row per
    calendar day of a pet's issue however many visits a pet logs.
    """
    days = (health.where(F.col("pet_id").isNotNull() & F.col("visit_date").isNotNull())
            .groupBy("pet_id", "issue", "visit_date").agg(F.count(F.lit(1)).alias("visits")))
    nxt = F.lead("visit_date").over(Window.partitionBy("pet_id", "issue").orderBy("visit_date"))
    return (days.withColumn("next_visit_date", nxt)
            .select("pet_id", "issue", "visit_date", "visits", "next_visit_date",
                    F.datediff("next_visit_date", "visit_date").cast("int").alias("days_to_next")))


def owner_activity_heatmap(inputs: PetInputs) -> DataFrame:
    """Entries and distinct pets per (owner age band, month, weekday 1=Monday..7=Sunday).

    The matrix behind a usage heat map: consolidated entries with a date,
    counted per registry row like every consolidated figure.
    """
    weekday = (F.weekday("date") + 1).alias("weekday")
    log = unified_log(inputs)
    # A pet has one fact per cell of the matrix, so counting facts counts pets.
    facts = entry_facts(inputs, log_by=["year_month", weekday], registry_by=["owner_age_group"], log=log, width=width_for(log))
    return (facts.where(F.col("weekday").isNotNull())
            .groupBy("owner_age_group", "year_month", "weekday")
            .agg(F.sum("entries").cast("long").alias("entries"), F.count("pet_id").alias("pets")))
