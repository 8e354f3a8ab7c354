"""Declared schemas of the pet-care feeds and of the consolidated table.

Every input is read under a fixed schema, never an inferred one. Ids are
64-bit. Every field is nullable: the data-quality gates, not the schema,
decide which NULLs stop a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("pet_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("duration_minutes", T.StringType()),
])

HEALTH_SCHEMA = T.StructType([
    T.StructField("pet_id", T.LongType()),
    T.StructField("visit_date", T.DateType()),
    T.StructField("issue", T.StringType()),
    T.StructField("resolution", T.StringType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("pet_id", T.LongType()),
    T.StructField("owner_age_group", T.StringType()),
    T.StructField("pet_type", T.StringType()),
])

# Feed name -> declared schema; drop files name their feed.
FEED_SCHEMAS = {
    "pet_activities": ACTIVITY_SCHEMA,
    "pet_health": HEALTH_SCHEMA,
    "users": REGISTRY_SCHEMA,
}

# The column each input's gate requires to be non-NULL.
GATE_COLUMNS = {
    "pet_activities": "date",
    "pet_health": "pet_id",
    "users": "pet_id",
}

CONSOLIDATED_SCHEMA = T.StructType([
    T.StructField("pet_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("duration_minutes", T.StringType()),
    T.StructField("issue", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("owner_age_group", T.StringType()),
    T.StructField("pet_type", T.StringType()),
    T.StructField("year_month", T.StringType()),
])

CONSOLIDATED_COLUMNS = [f.name for f in CONSOLIDATED_SCHEMA.fields]
LOG_COLUMNS = ["pet_id", "date", "activity_type", "duration_minutes", "issue", "resolution"]
REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]
