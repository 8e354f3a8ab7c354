"""Counting primitives used by the report: distinct counts, frequency counts
and shares.

Distinct counts here treat NULL as one more value when asked to, matching
``SELECT DISTINCT ... COUNT`` rather than SQL's ``COUNT(DISTINCT ...)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_count(col: str | Column, null_is_value: bool = True) -> Column:
    """Number of distinct values; NULL counts as one value when ``null_is_value``."""
    c = F.col(col) if isinstance(col, str) else col
    base = F.count_distinct(c)
    if not null_is_value:
        return base
    return base + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def group_count(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key; NULL is its own group. Column ``count`` is bigint."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def distinct_pairs_count(df: DataFrame, entity: str, category: str) -> DataFrame:
    """Per ``category``, the number of distinct (entity, category) pairs.

    An entity listed under two categories counts in both; NULL entity and
    NULL category are values like any other.
    """
    return group_count(df.select(entity, category).distinct(), category)


def shares(df: DataFrame, count_col: str, partition: list[str], total: Column | None = None,
           name: str = "share") -> DataFrame:
    """Each row's fraction of its partition's total ``count_col``.

    The input is a small aggregate (one row per category); the window
    partitions by ``partition`` so each partition's rows meet in one task.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*partition)
    denom = F.sum(F.col(count_col)).over(w) if total is None else total
    return df.withColumn(name, F.col(count_col).cast("double") / denom)
