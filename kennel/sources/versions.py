"""Results that readers see in one step, each beside the ones before it.

A run writes into a folder of its own. Only when all of it is there does a row
in the ``published`` table name that folder; the row is one small file, which
appears at once. A run that stops midway thus changes nothing for readers, and
no earlier result is touched. One run at a time may publish below a root.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

PUBLISHED = "version long, folder string, through date"


def versions(spark: SparkSession, root: str) -> list[Row]:
    """(version, folder, through) of every published result, oldest first; there is one per run."""
    try:
        rows = spark.read.schema(PUBLISHED).parquet(f"{root}/published").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [Row(version=row.version, folder=f"{root}/{row.folder}", through=row.through)
            for row in sorted(rows, key=lambda row: row.version)]


def publish(spark: SparkSession, root: str, write: Callable[[str], None], through: dt.date | None = None) -> Row:
    """Let ``write`` fill a new folder, then make it the current version. ``through`` is the last night it covers."""
    before = versions(spark, root)
    version = before[-1].version + 1 if before else 1
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    write(f"{root}/{folder}")
    row = spark.createDataFrame([(version, folder, through)], PUBLISHED)
    row.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return versions(spark, root)[-1]


def read_parts(spark: SparkSession, found: list[Row], part: str) -> DataFrame:
    """One part of several versions as a single table."""
    return spark.read.parquet(*(f"{version.folder}/{part}" for version in found))
