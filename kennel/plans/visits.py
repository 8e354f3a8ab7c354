"""What pets do around a health visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.functions.cleaning import HEALTH_LABEL, clean_duration, clean_label, numeric_minutes

WINDOW_DAYS = 14


def activity_around_visits(activities: DataFrame, health: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Activities and their minutes in the days before and after health visits, per issue.

    Returns (issue, visits, entries_before, entries_after, minutes_before,
    minutes_after). A visit is a distinct pet, day and issue; the day itself
    counts for neither side. An activity counts for every visit it lies near.

    Activities are summed per pet and day first. Each day of a visit then takes
    the sums of the days around it from a window over its pet's days, so no
    activity is paired with visits, however many a pet has of both.
    """
    label = clean_label("activity_type")
    minutes = numeric_minutes(clean_duration("duration_minutes", label))
    days = (activities.where(F.col("pet_id").isNotNull() & F.col("date").isNotNull() & (label != HEALTH_LABEL))
            .groupBy("pet_id", "date").agg(F.count("*").alias("entries"), F.sum(minutes).alias("minutes")))
    visits = (health.where(F.col("pet_id").isNotNull() & F.col("visit_date").isNotNull())
              .select("pet_id", F.col("visit_date").alias("date"), F.coalesce("issue", F.lit("")).alias("issue")).distinct())
    days = (days.unionByName(visits.select("pet_id", "date", F.lit(0).alias("entries"), F.lit(None).cast("double").alias("minutes")))
            .groupBy("pet_id", "date").agg(F.sum("entries").alias("entries"), F.sum("minutes").alias("minutes")))

    by_day = Window.partitionBy("pet_id").orderBy(F.unix_date("date"))
    sides = {"before": by_day.rangeBetween(-window_days, -1), "after": by_day.rangeBetween(1, window_days)}
    figures = [f"{figure}_{side}" for figure in ("entries", "minutes") for side in sides]
    near = days.select("pet_id", "date", *(F.coalesce(F.sum(figure).over(frame), F.lit(0)).alias(f"{figure}_{side}")
                                           for figure in ("entries", "minutes") for side, frame in sides.items()))
    return visits.join(near, ["pet_id", "date"]).groupBy("issue").agg(
        F.count("*").alias("visits"), *(F.sum(c).alias(c) for c in figures))
