"""Approximate aggregates for very large inputs.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
  which returns actual input values with a bounded rank error.
* Heavy hitters use mergeable Misra-Gries summaries: every task keeps at most
  ``k`` counters over its rows (an Arrow-batched pandas step), the summaries
  are summed per key in a normal aggregate, and each count is then low by at
  most ``rows / (k + 1)``. Only ``k`` rows per task cross the shuffle,
  however large or skewed the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("is_total", T.BooleanType()),
])


def approx_distinct(col: str | Column, rsd: float = 0.01, null_is_value: bool = False) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    c = F.col(col) if isinstance(col, str) else col
    est = F.approx_count_distinct(c, rsd)
    if null_is_value:
        est = est + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
    return est


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries merge step: subtract the (k+1)-th largest count, keep positives."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarize(k: int, key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            keys = batch[key].dropna()
            total += len(keys)
            counts = _prune(counts.add(keys.astype("int64").value_counts(), fill_value=0)
                            .astype("int64"), k)
        out = pd.DataFrame({"key": counts.index.astype("int64"), "n": counts.values.astype("int64"),
                            "is_total": False})
        out = pd.concat([out, pd.DataFrame({"key": [None], "n": [total], "is_total": [True]})],
                        ignore_index=True)
        yield out.astype({"key": "Int64"})
    return run


def heavy_hitter_summary(df: DataFrame, key: str, k: int) -> DataFrame:
    """Merged Misra-Gries summary: (key, n, is_total) with one total row.

    ``n`` of a key is at most its true count and at least the true count
    minus ``total / (k + 1)``; keys absent from the summary have true count
    at most ``total / (k + 1)``.
    """
    parts = df.select(key).mapInPandas(_summarize(k, key), SUMMARY_SCHEMA)
    return parts.groupBy("key", "is_total").agg(F.sum("n").cast("long").alias("n"))
