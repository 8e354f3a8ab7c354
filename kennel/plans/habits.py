"""How well a pet's habits tell its type.

Every kind of pet has its own mix of activities and durations. A naive Bayes
model learns it from counts of activities by label and length, one row per
pet, and is tested on pets that it has not seen.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.functions.cleaning import clean_label, numeric_minutes

LABELS = ("Walking", "Playing", "Resting", "Swimming", "Grooming")
# Activities are told apart by length at these minutes.
LENGTHS = (10, 20, 30, 45, 60, 90, 120)
HELD_OUT = 5


def registered_types(registry: DataFrame) -> DataFrame:
    """(pet_id, pet_type) of pets registered under exactly one type, blanks around it and case aside."""
    kind = F.nullif(F.lower(F.trim("pet_type")), F.lit(""))
    types = registry.where(F.col("pet_id").isNotNull()).groupBy("pet_id").agg(
        F.min(kind).alias("pet_type"), F.max(kind).alias("other"))
    return types.where(F.col("pet_type") == F.col("other")).drop("other")


def habit_counts(activities: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per pet with its number of activities by label and length, and the names of these columns."""
    label, minutes = clean_label("activity_type"), numeric_minutes("duration_minutes")
    length = F.lit(0)
    for border in LENGTHS:
        length = length + (minutes >= border).cast("int")
    length = F.coalesce(length, F.lit(-1))
    counts: dict[str, Column] = {}
    for k, name in enumerate((*LABELS, None)):
        same = label == name if name else ~label.isin(*LABELS)
        for n in range(-1, len(LENGTHS) + 1):
            counts[f"n_{k}_{n + 1}"] = F.count_if(same & (length == n))
    rows = activities.where(F.col("pet_id").isNotNull()).groupBy("pet_id").agg(*(c.alias(name) for name, c in counts.items()))
    return rows, list(counts)


def holdout_accuracy(activities: DataFrame, registry: DataFrame) -> DataFrame:
    """How often the type of held-out pets is predicted right, beside always guessing the commonest type.

    Returns one row (training_pets, held_out_pets, accuracy, majority_accuracy).
    Pets with an id divisible by ``HELD_OUT`` are held out. Shares are NULL if
    there are no pets to learn from or to test.
    """
    habits, columns = habit_counts(activities)
    pets = VectorAssembler(inputCols=columns, outputCol="habits").transform(
        habits.join(registered_types(registry), "pet_id")).select(
        "pet_id", "pet_type", "habits", (F.col("pet_id") % HELD_OUT == 0).alias("held_out")).checkpoint()
    training = pets.where("NOT held_out")
    commonest = training.groupBy("pet_type").count().orderBy(F.desc("count"), "pet_type").first()
    tested = pets.withColumn("predicted", F.lit(None).cast("string"))
    if commonest:
        types = StringIndexer(inputCol="pet_type", outputCol="label").fit(training)
        model = NaiveBayes(featuresCol="habits", labelCol="label").fit(types.transform(training))
        tested = IndexToString(inputCol="prediction", outputCol="predicted", labels=types.labels).transform(model.transform(pets))
    held_out, right = F.col("held_out"), F.col("predicted") == F.col("pet_type")
    usual = F.col("pet_type") == F.lit(commonest["pet_type"] if commonest else None)
    share = lambda hit: F.avg(F.when(held_out & F.lit(bool(commonest)), hit.cast("double")))
    return tested.agg(F.count_if(~held_out).alias("training_pets"), F.count_if(held_out).alias("held_out_pets"),
                      share(right).alias("accuracy"), share(usual).alias("majority_accuracy"))
