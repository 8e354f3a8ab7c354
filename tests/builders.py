"""Small hand-made inputs for tests."""

import datetime as dt

from pyspark.sql import types as T

from kennel.schemas import ACTIVITY_SCHEMA, HEALTH_SCHEMA, REGISTRY_SCHEMA
from kennel.sources.tables import FEED_LINES_SCHEMA, PetInputs

D = dt.date

ACTIVITY_WITH_DROP = T.StructType(ACTIVITY_SCHEMA.fields + [T.StructField("drop_date", T.DateType())])
HEALTH_WITH_DROP = T.StructType(HEALTH_SCHEMA.fields + [T.StructField("drop_date", T.DateType())])


def pet_inputs(spark, registry, activities, health, with_drop_date=False):
    if with_drop_date:
        return PetInputs(spark.createDataFrame(activities, ACTIVITY_WITH_DROP),
                         spark.createDataFrame(health, HEALTH_WITH_DROP),
                         spark.createDataFrame(registry, REGISTRY_SCHEMA))
    return PetInputs(spark.createDataFrame(activities, ACTIVITY_SCHEMA),
                     spark.createDataFrame(health, HEALTH_SCHEMA),
                     spark.createDataFrame(registry, REGISTRY_SCHEMA))


# Registry: an ordinary pet, a second pet without events, a pet shared by two
# owners, and a pet without an owner.
GOLDEN_REGISTRY = [
    (1, 10, "18-25", "Dog"),
    (1, 11, "18-25", "Cat"),
    (2, 12, "66+", "Dog"),
    (3, 12, "26-35", "Dog"),
    (None, 13, None, "Fish"),
]

# Activities: short labels, a duplicate, the dash sentinel, a NULL label, a
# non-canonical label with unreadable duration, an unregistered pet and a
# row without a pet.
GOLDEN_ACTIVITIES = [
    (10, D(2023, 1, 5), "Walk", "30"),
    (10, D(2023, 1, 5), "Walk", "30"),
    (10, D(2023, 2, 1), "Rest", "-"),
    (12, D(2023, 2, 10), "Play", "15"),
    (13, D(2023, 10, 3), None, "45"),
    (13, D(2023, 10, 4), "walk", "abc"),
    (99, D(2023, 3, 1), "Walking", "20"),
    (None, D(2023, 3, 2), "Resting", "5"),
]

# Health visits: a NULL resolution and an undated visit.
GOLDEN_HEALTH = [
    (10, D(2023, 2, 14), "Injury", None),
    (13, None, "Dental", "Resolved"),
]

GOLDEN_CONSOLIDATED = [
    (10, D(2023, 1, 5), "Walking", "30", "", "", 1, "18-25", "Dog", "2023-01"),
    (10, D(2023, 1, 5), "Walking", "30", "", "", 1, "18-25", "Dog", "2023-01"),
    (10, D(2023, 2, 1), "Resting", None, "", "", 1, "18-25", "Dog", "2023-02"),
    (10, D(2023, 2, 14), "Health", "0", "Injury", "", 1, "18-25", "Dog", "2023-02"),
    (11, None, None, None, None, None, 1, "18-25", "Cat", None),
    (12, D(2023, 2, 10), "Playing", "15", "", "", 2, "66+", "Dog", "2023-02"),
    (12, D(2023, 2, 10), "Playing", "15", "", "", 3, "26-35", "Dog", "2023-02"),
    (13, D(2023, 10, 3), "Health", "0", "", "", None, None, "Fish", "2023-10"),
    (13, D(2023, 10, 4), "walk", "abc", "", "", None, None, "Fish", "2023-10"),
    (13, None, "Health", "0", "Dental", "Resolved", None, None, "Fish", None),
]


def golden_inputs(spark):
    return pet_inputs(spark, GOLDEN_REGISTRY, GOLDEN_ACTIVITIES, GOLDEN_HEALTH)


def feed_lines(spark, files):
    """Lines of drop files given as {path: (feed, [line, ...])}, line 1 first."""
    when = dt.datetime(2023, 1, 3, 4, 0, 0)
    rows = [(path, i + 1, feed, line, when)
            for path, (feed, lines) in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LINES_SCHEMA)
