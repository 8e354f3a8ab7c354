"""Predict a pet's registered type from what it logs, to flag registry entries
whose type looks mistyped.

Features per registered pet come from the activity log alone: number of
entries, the share of each canonical label, of unlabelled and of other
labels, the share of unrecorded durations and the mean numeric minutes per
canonical label. The target is the registered type with blanks trimmed and
case folded ('dog', 'Dog ' and 'DOG' are one type); pets without a type are
only scored. A fixed fifth of pets (by a hash of the id) is held out to
measure accuracy; a multinomial logistic regression is trained on the rest.
Feature building is a per-pet aggregate; training and scoring are Spark ML
jobs, nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.functions.cleaning import clean_label, numeric_minutes

CANONICAL = ("Walking", "Playing", "Resting")
HOLDOUT_BUCKETS = 5
FLAG_CONFIDENCE = 0.8

FEATURES = ["entries_log", "share_walking", "share_playing", "share_resting", "share_unlabelled",
            "share_other", "share_unrecorded", "mean_walking", "mean_playing", "mean_resting"]


def pet_features(activities: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per registered pet: features, normalised type and hold-out flag."""
    label = clean_label("activity_type")
    minutes = numeric_minutes(F.nullif("duration_minutes", F.lit("-")))
    raw = F.col("activity_type")
    per_pet = activities.where(F.col("pet_id").isNotNull()).groupBy("pet_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(label == c).alias(f"c_{c.lower()}") for c in CANONICAL],
        F.count_if(raw.isNull()).alias("c_unlabelled"),
        F.count_if(F.col("duration_minutes") == "-").alias("c_unrecorded"),
        *[F.avg(F.when(label == c, minutes)).alias(f"mean_{c.lower()}") for c in CANONICAL])
    types = (registry.where(F.col("pet_id").isNotNull())
             .select("pet_id", F.nullif(F.initcap(F.trim(F.lower("pet_type"))), F.lit(""))
                     .alias("pet_type"))
             .groupBy("pet_id").agg(F.min("pet_type").alias("registered_type")))
    n = F.col("n").cast("double")
    known = sum((F.col(f"c_{c.lower()}") for c in CANONICAL), F.col("c_unlabelled"))
    feats = types.join(per_pet, "pet_id", "left").select(
        "pet_id", "registered_type",
        F.log1p(F.coalesce(n, F.lit(0.0))).alias("entries_log"),
        *[F.coalesce(F.col(f"c_{c.lower()}") / n, F.lit(0.0)).alias(f"share_{c.lower()}")
          for c in CANONICAL],
        F.coalesce(F.col("c_unlabelled") / n, F.lit(0.0)).alias("share_unlabelled"),
        F.coalesce((F.col("n") - known) / n, F.lit(0.0)).alias("share_other"),
        F.coalesce(F.col("c_unrecorded") / n, F.lit(0.0)).alias("share_unrecorded"),
        *[F.coalesce(F.col(f"mean_{c.lower()}"), F.lit(0.0)).alias(f"mean_{c.lower()}")
          for c in CANONICAL])
    return feats.withColumn(
        "holdout", F.pmod(F.xxhash64("pet_id"), F.lit(HOLDOUT_BUCKETS)) == 0)


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="registered_type", outputCol="label", handleInvalid="skip"),
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=50, regParam=0.01),
    ])


def pet_type_from_activity(activities: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered pet: registered and predicted type, confidence, flag.

    ``flagged`` marks pets whose registered type differs from a prediction
    made with at least ``FLAG_CONFIDENCE``; ``holdout`` marks pets the
    model did not train on.
    """
    feats = pet_features(activities, registry).checkpoint()
    train = feats.where(~F.col("holdout") & F.col("registered_type").isNotNull())
    model = _pipeline().fit(train)
    labels = model.stages[0].labels
    scored = model.stages[1].transform(feats)
    scored = model.stages[2].transform(scored)
    scored = model.stages[3].transform(scored)
    to_type = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    scored = to_type.transform(scored)
    confidence = F.array_max(vector_to_array("probability"))
    return scored.select(
        "pet_id", "registered_type", "predicted_type", confidence.alias("confidence"),
        (F.col("registered_type").isNotNull()
         & (F.col("predicted_type") != F.col("registered_type"))
         & (confidence >= FLAG_CONFIDENCE)).alias("flagged"),
        "holdout")
