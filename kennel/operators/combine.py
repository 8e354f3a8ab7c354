"""Stacking logs and joining them to the registry.

The registry join keeps every registry row: rows whose pet has entries repeat
once per entry, rows without entries appear once with NULL log columns
("padding rows"). It is evaluated as an inner join plus an anti join rather
than one left outer join, because Spark can only split skewed partitions of
the preserved side of an outer join, and here the skew (one pet holding a
large share of all entries) sits in the log. The inner join goes through
``skew_join`` so hot pets are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.operators.skew import hot_keys, rows_per_key, salted_join
from kennel.session import ensure_checkpoint_dir


def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """UNION ALL matched by column name; columns missing on a side are NULL."""
    return left.unionByName(right, allowMissingColumns=True)


def left_join_preserving(registry: DataFrame, log: DataFrame, key: str,
                         log_columns: list[str], hot: DataFrame | None | bool = True) -> DataFrame:
    """``registry LEFT JOIN log USING (key)``, computed skew-safely.

    ``log_columns`` are the log's non-key columns, filled with NULL on
    padding rows. Registry rows with a NULL key never match and become
    padding rows directly, without entering any shuffle. ``hot`` is as in
    ``salted_join``. If hot keys must be found first, the log's rows per key are
    counted and stored once; they also tell which registry rows have no entry.
    """
    reg_cols = [c for c in registry.columns if c != key]
    log_keys = rows_per_key(log, [key])
    if hot is True:
        ensure_checkpoint_dir(log.sparkSession)
        log_keys = log_keys.checkpoint()
        hot = hot_keys(log, registry, [key], counts=log_keys)
    matched = salted_join(log, registry, key, hot=hot)
    unmatched = (registry.where(F.col(key).isNotNull())
                 .join(log_keys, key, "left_anti")
                 .unionByName(registry.where(F.col(key).isNull())))
    padding = unmatched.select(
        F.col(key), *[F.col(c) for c in reg_cols],
        *[F.lit(None).cast(log.schema[c].dataType).alias(c) for c in log_columns])
    return matched.unionByName(padding)
