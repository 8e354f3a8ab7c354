"""Forecast which pets will go quiet.

How long ago and how regularly a pet was active says how likely it is to stay
so. The model learns this from the past: it looks at usage as it was known one
period earlier, and at who has fallen silent since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.operators.skew import width_for
from kennel.plans.consolidate import stack_logs
from kennel.sources.tables import PetInputs

AS_OF = dt.date(2024, 10, 2)
QUIET_DAYS = 90
# Active days are counted over so many days back.
SPANS = (30, 60, 90, 180, 365)
FEATURES = ("last_age", "first_age", "entries", "mean_gap", *(f"days_{n}" for n in SPANS))


def usage(days: DataFrame, as_of: dt.date, width: int) -> DataFrame:
    """One row per pet with what its entries up to ``as_of``, arrived by then, say about its usage; found in ``width`` tasks."""
    age = F.datediff(F.lit(as_of), "date")
    known = days.where((F.col("date") <= F.lit(as_of)) & (F.col("drop_date") <= F.lit(as_of))).repartition(width, "pet_id")
    per_day = known.groupBy("pet_id", age.alias("age")).agg(F.sum("entries").alias("entries"))
    rows = per_day.groupBy("pet_id").agg(
        F.min("age").alias("last_age"), F.max("age").alias("first_age"), F.sum("entries").alias("entries"), F.count("*").alias("n"),
        *(F.count_if(F.col("age") < n).alias(f"days_{n}") for n in SPANS))
    rows = rows.withColumn("mean_gap", (F.col("first_age") - F.col("last_age")) / F.greatest(F.col("n") - 1, F.lit(1)))
    return rows.select("pet_id", *(F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES))


def with_silence(pets: DataFrame, days: DataFrame, as_of: dt.date) -> DataFrame:
    """``pets`` with whether each has no entry in the ``QUIET_DAYS`` days after ``as_of``."""
    until = as_of + dt.timedelta(QUIET_DAYS)
    active = days.where((F.col("date") > F.lit(as_of)) & (F.col("date") <= F.lit(until))).select("pet_id").distinct()
    return pets.join(active.withColumn("active", F.lit(True)), "pet_id", "left").withColumn(
        "fell_silent", F.col("active").isNull()).drop("active")


def inactivity_forecast(inputs: PetInputs, as_of: dt.date = AS_OF) -> DataFrame:
    """Per registered pet with an entry by ``as_of``: the risk of no entry in the next 90 days, and whether that came true.

    Returns (pet_id, risk, fell_silent). Only rows that had arrived by ``as_of``
    bear on the risk. Without earlier usage to learn from, every risk is 0.5.
    """
    registered = inputs.registry.select("pet_id").where(F.col("pet_id").isNotNull()).distinct()
    # A pet's entries are counted per day and night first.
    log = stack_logs(inputs.activities, inputs.health, keep_drop_date=True)
    width = width_for(log)
    days = (log.where(F.col("date").isNotNull()).select("pet_id", "date", "drop_date").repartition(width, "pet_id", "date")
            .groupBy("pet_id", "date", "drop_date").agg(F.count("*").alias("entries"))
            .join(registered, "pet_id", "left_semi").checkpoint())
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    now = with_silence(features.transform(usage(days, as_of, width)), days, as_of)
    earlier, arrived = as_of - dt.timedelta(QUIET_DAYS), days.where(F.col("drop_date") <= F.lit(as_of))
    past = with_silence(features.transform(usage(arrived, earlier, width)), arrived, earlier).select(
        "raw", F.col("fell_silent").cast("double").alias("label")).checkpoint()
    if past.isEmpty():
        return now.select("pet_id", F.lit(0.5).alias("risk"), "fell_silent")
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(past)
    model = LogisticRegression(family="multinomial", regParam=0.001).fit(scaler.transform(past))
    risk = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return model.transform(scaler.transform(now)).select("pet_id", risk.alias("risk"), "fell_silent")
