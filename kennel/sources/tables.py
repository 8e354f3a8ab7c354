"""Read the job's inputs from a folder of Parquet tables.

A data folder holds one ``<name>.parquet`` per table. Readers select only the
declared columns and cast them to the declared types, so column pruning
reaches the scan and every downstream step sees the same types whatever the
file's physical encoding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.schemas import ACTIVITY_SCHEMA, HEALTH_SCHEMA, REGISTRY_SCHEMA

DROP_DATE = T.StructField("drop_date", T.DateType())

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("drop_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


MANIFEST_SCHEMA = T.StructType([
    T.StructField("drop_file", T.StringType()),
    T.StructField("sent_bytes", T.LongType()),
    T.StructField("sent_md5", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<root>/<name>.parquet`` projected and cast to ``schema``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_activities(spark: SparkSession, root: str, with_drop_date: bool = False) -> DataFrame:
    fields = ACTIVITY_SCHEMA.fields + ([DROP_DATE] if with_drop_date else [])
    return read_table(spark, root, "pet_activities", T.StructType(fields))


def read_health(spark: SparkSession, root: str, with_drop_date: bool = False) -> DataFrame:
    fields = HEALTH_SCHEMA.fields + ([DROP_DATE] if with_drop_date else [])
    return read_table(spark, root, "pet_health", T.StructType(fields))


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users", REGISTRY_SCHEMA)


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines", FEED_LINES_SCHEMA)


def read_collar_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activities recorded by pets' collars, with the columns of the activity log."""
    return read_table(spark, root, "collar_activities", ACTIVITY_SCHEMA)


def read_drop_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The sender's list of dropped files."""
    return read_table(spark, root, "drop_manifest", MANIFEST_SCHEMA)


@dataclass(frozen=True)
class PetInputs:
    """The three inputs of the report job."""

    activities: DataFrame
    health: DataFrame
    registry: DataFrame


def read_inputs(spark: SparkSession, root: str, with_drop_date: bool = False) -> PetInputs:
    return PetInputs(
        activities=read_activities(spark, root, with_drop_date),
        health=read_health(spark, root, with_drop_date),
        registry=read_registry(spark, root),
    )
