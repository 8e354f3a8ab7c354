"""Cheap estimates of report figures for very large inputs, with stated error.

* ``approx_summary_kpis``: distinct owners and pets by HyperLogLog++, each
  well within 5% relative error (rsd 1%).
* ``approx_monthly_active_pets``: distinct active registered pets per month.
  The months are exact; each estimate is a HyperLogLog++ count.
* ``approx_duration_quantiles``: median and 90th percentile of numeric
  activity minutes per cleaned label; values are actual inputs whose rank is
  within ``1 / accuracy`` of n of the target rank, and n is exact.
* ``hot_pet_detection``: pets holding at least ``min_share`` of the activity
  log, found in one pass with Misra-Gries summaries sized so every such pet
  is reported, no pet below ``min_share - slack`` is, and each share is
  within ``1 / (k + 1)`` of the truth.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.functions.cleaning import numeric_minutes
from kennel.operators.sketches import approx_distinct, heavy_hitter_summary
from kennel.plans.consolidate import SOURCE_ACTIVITY, entry_facts, unified_log
from kennel.sources.tables import PetInputs

RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_summary_kpis(inputs: PetInputs, rsd: float = RSD) -> DataFrame:
    """Estimated distinct owners (NULL one value) and pets of the report."""
    figures = inputs.registry.agg(
        approx_distinct("owner_id", rsd, null_is_value=True).alias("number_of_owners"),
        approx_distinct("pet_id", rsd, null_is_value=True).alias("number_of_pets"))
    return (figures.unpivot([], ["number_of_owners", "number_of_pets"], "metric", "estimate")
            .select("metric", F.col("estimate").cast("double").alias("estimate")))


def approx_monthly_active_pets(inputs: PetInputs, rsd: float = RSD) -> DataFrame:
    """Estimated distinct registered pets with an entry, per month."""
    facts = entry_facts(inputs, log_by=["year_month"], per_registry_row=False)
    return (facts.where(F.col("year_month").isNotNull()).groupBy("year_month")
            .agg(approx_distinct("pet_id", rsd).cast("double").alias("estimate")))


def approx_duration_quantiles(inputs: PetInputs, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per cleaned activity label: exact n, estimated p50 and p90 of minutes."""
    log = unified_log(inputs, keep_source=True).where(F.col("source") == SOURCE_ACTIVITY)
    minutes = numeric_minutes("duration_minutes")
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return (log.groupBy("activity_type").agg(F.count(minutes).alias("n"), q.alias("q"))
            .where(F.col("n") > 0)
            .select("activity_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def hot_pet_detection(activities: DataFrame, min_share: float = 0.01,
                      share_error: float = 0.0005) -> DataFrame:
    """Pets with an estimated share of non-NULL activity rows near or above ``min_share``.

    ``share_error`` bounds the under-estimate of every share; pets are listed
    when their estimate reaches ``min_share - share_error``.
    """
    k = math.ceil(1 / share_error)
    summary = heavy_hitter_summary(activities.where(F.col("pet_id").isNotNull()), "pet_id", k)
    summary = summary.checkpoint()
    total = summary.where(F.col("is_total")).agg(F.sum("n")).collect()[0][0] or 0
    if total == 0:
        return summary.where(F.lit(False)).select(F.col("key").alias("pet_id"),
                                                  F.lit(0.0).alias("est_share"))
    return (summary.where(~F.col("is_total"))
            .select(F.col("key").alias("pet_id"), (F.col("n") / F.lit(total)).alias("est_share"))
            .where(F.col("est_share") >= min_share - share_error))
