"""Raw pet type spellings and the folded forms they share, and the types of the consolidated table."""

from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from builders import GOLDEN_ACTIVITIES, GOLDEN_HEALTH, GOLDEN_REGISTRY, pet_inputs
from kennel import entrypoints
from kennel.plans.audits import registry_type_normalisation
from kennel.schemas import REGISTRY_SCHEMA


def test_spellings_that_fold_together(spark):
    rows = [
        (1, 10, "18-25", "Cat"),
        (2, 10, "26-35", "Cat"),
        (3, 11, "18-25", "Cat "),
        (4, 12, "66+", " CAT"),
        (5, 13, "66+", "Dog"),
        (6, None, None, "Dog"),
        (7, 14, None, None),
        (8, 15, None, None),
        (9, 16, None, ""),
    ]
    got = Counter(tuple(r) for r in
                  registry_type_normalisation(spark.createDataFrame(rows, REGISTRY_SCHEMA)).collect())
    assert got == Counter([
        ("Cat", "cat", 2, 1, 3),
        ("Cat ", "cat", 1, 1, 3),
        (" CAT", "cat", 1, 1, 3),
        # A registry row without a pet counts as a row but not as a pet.
        ("Dog", "dog", 2, 1, 1),
        (None, None, 2, 2, 1),
        ("", "", 1, 1, 1),
    ])


def test_described_schema_follows_the_inputs(spark, monkeypatch):
    inputs = pet_inputs(spark, GOLDEN_REGISTRY, GOLDEN_ACTIVITIES, GOLDEN_HEALTH)
    changed = replace(inputs, registry=inputs.registry.withColumn("owner_id", F.col("owner_id").cast("string")))
    monkeypatch.setattr(entrypoints, "read_inputs", lambda *_: changed)
    types = {r.name: r.type for r in entrypoints.schema_describe(spark, "").collect()}
    assert (types["owner_id"], types["pet_id"]) == ("string", "bigint")
