"""Skew-safe equi-joins between a large table and a smaller, possibly also
repeated, one.

A single key (one pet, one drop file) may hold a large share of the large
side, and may also repeat on the small side, so that its share of the join
output is the product of both. A plain sort-merge join does all of that
key's work in one task.

``hot_keys`` counts rows per key on both sides (map-side partial
aggregation, then a join of the two per-key counts, so no key is ever
gathered whole) and collects at most ``max_hot_keys`` keys whose input or
output exceeds the per-task budget ``split_rows``. Each hot key gets a grid
of ``a x b`` buckets: large-side rows pick a row of the grid by a hash of
their place in the input and are repeated across its ``b`` columns;
small-side rows pick a column and are repeated down its ``a`` rows. Every pair of matching
rows meets in exactly one bucket, and each bucket holds at most about
``split_rows`` rows of output. ``b`` stays 1 unless the key repeats more
than ``sqrt(split_rows)`` times on the small side, so the usual case only
repeats the few small-side rows of the hot key.

For inner joins with hot keys both salted sides are hash-partitioned on
(key, salts) to the session's shuffle width, or twice the number of hot
buckets if that is larger. The join reuses that
partitioning, and adaptive execution does not merge user-numbered
partitions, so buckets whose inputs are small in bytes but whose output is
large are not coalesced back into one task.

Both sides must come straight from stored rows (scans or checkpoints), not
from a shuffle: only then does a task recomputed after executor loss see its
rows in the same order and route every row exactly as before. Adaptive skew
splitting stays enabled as a second line of defence for keys below the top-k
cut-off.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_ROWS_CONF = "kennel.skew.splitRows"
DEFAULT_SPLIT_ROWS = 2_000_000

ROW_SALT = "_salt_a"
COL_SALT = "_salt_b"
ROWS = "_grid_a"
COLS = "_grid_b"


# Rows of a shuffled task whose ids and dates are held in memory one by one.
TASK_ROWS = 500_000


def width_for(df: DataFrame) -> int:
    """Partitions for a shuffle of all rows of ``df``, with about ``TASK_ROWS`` rows each at most.

    Spark merges shuffled partitions by their compressed size. Ids and dates
    take so few bytes there that a merged task could hold tens of millions of
    them; partitions whose number is given stay apart. Counting the rows of a
    Parquet table reads only its footers.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // TASK_ROWS))


def _conf_int(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))


def grid_for(left_rows: int, right_rows: int, split_rows: int) -> tuple[int, int]:
    """Bucket grid (a, b) keeping each bucket near ``split_rows`` of work."""
    right_rows = max(right_rows, 1)
    b = max(1, math.ceil(right_rows / math.sqrt(split_rows)))
    right_per_col = math.ceil(right_rows / b)
    a = max(1, math.ceil(left_rows * right_per_col / split_rows),
            math.ceil(left_rows / split_rows))
    return a, b


def heavier_than_a_task(work: DataFrame, column: str, split_rows: int) -> list:
    """The rows of ``work`` whose ``column`` exceeds ``split_rows`` and a shuffle partition's fair share.

    Fewer rows than there are partitions can exceed that share, so the result
    is small enough to collect and broadcast however large the input is.
    """
    width = int(work.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = work.agg(F.sum(F.col(column).cast("double"))).first()[0] or 0
    return work.where(F.col(column) > max(split_rows, total / width)).collect()


def rows_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys without NULLs and their number of ``rows``."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def hot_keys(big: DataFrame, small: DataFrame, keys: list[str],
             split_rows: int | None = None, counts: DataFrame | None = None) -> DataFrame | None:
    """Keys whose join work is more than one task should do, with their bucket grid.

    ``counts`` may hold the ``rows_per_key`` of ``big`` if they are stored; else
    it is read twice. Returns None when no key is hot.
    """
    spark = big.sparkSession
    split_rows = split_rows or _conf_int(spark, SPLIT_ROWS_CONF, DEFAULT_SPLIT_ROWS)
    left = (counts or rows_per_key(big, keys)).withColumnRenamed("rows", "l")
    right = rows_per_key(small, keys).withColumnRenamed("rows", "r")
    work = (left.join(right, keys, "left")
            .withColumn("r", F.coalesce(F.col("r"), F.lit(0)))
            .withColumn("w", F.greatest(F.col("l"), F.col("l") * F.col("r"))))
    rows = heavier_than_a_task(work, "w", split_rows)
    if not rows:
        return None
    key_fields = [big.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField(ROWS, T.IntegerType(), False),
                                        T.StructField(COLS, T.IntegerType(), False)])
    data = [tuple(r[k] for k in keys) + grid_for(r["l"], r["r"], split_rows) for r in rows]
    return spark.createDataFrame(data, schema)


def join_width(spark: SparkSession, hot: DataFrame) -> int:
    """Partitions for a salted inner join: the shuffle width, or twice the
    number of hot buckets when larger, so hashed buckets rarely share a task.
    The hot table is a small local table, so summing it is cheap."""
    buckets = hot.agg(F.sum(F.col(ROWS) * F.col(COLS))).collect()[0][0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * int(buckets))


def _row_number_hash() -> F.Column:
    """A hash of the row's place in its input, so that equal rows of a key are spread as well.

    A repeated task must see its rows in the same order, as scans of files and
    checkpoints give them.
    """
    return F.xxhash64(F.monotonically_increasing_id())


def salted_join(big: DataFrame, small: DataFrame, keys: str | list[str],
                how: str = "inner", hot: DataFrame | None | bool = True) -> DataFrame:
    """``big JOIN small USING (keys)`` with hot keys spread over bucket grids.

    ``how`` is one in which ``big`` drives the result: inner, left,
    left_semi or left_anti. Except for inner joins only the large side is
    split, since its rows must not be repeated. ``hot`` may be a precomputed
    hot-key table, None for no salting, or True to detect hot keys now.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for salting: {how}")
    if hot is True:
        hot = hot_keys(big, small, keys)
    if hot is None or hot is False:
        return big.join(small, keys, how)
    one_column = how != "inner"
    if one_column:
        hot = hot.withColumn(ROWS, F.col(ROWS) * F.col(COLS)).withColumn(COLS, F.lit(1))
    # There are fewer hot keys than shuffle partitions, so broadcasting them is safe.
    hot_b = F.broadcast(hot)
    a = F.coalesce(F.col(ROWS), F.lit(1))
    b = F.coalesce(F.col(COLS), F.lit(1))
    big_s = (big.join(hot_b, keys, "left")
             .withColumn(ROW_SALT, F.pmod(_row_number_hash(), a).cast("int"))
             .withColumn(COL_SALT, F.explode(F.sequence(F.lit(0), b - 1)))
             .drop(ROWS, COLS))
    small_s = (small.join(hot_b, keys, "left")
               .withColumn(COL_SALT, F.pmod(_row_number_hash(), b).cast("int"))
               .withColumn(ROW_SALT, F.explode(F.sequence(F.lit(0), a - 1)))
               .drop(ROWS, COLS))
    join_keys = keys + [ROW_SALT, COL_SALT]
    if not one_column:
        width = join_width(big.sparkSession, hot)
        big_s = big_s.repartition(width, *join_keys)
        small_s = small_s.repartition(width, *join_keys)
    return big_s.join(small_s, join_keys, how).drop(ROW_SALT, COL_SALT)


def hot_keys_from_counts(spark: SparkSession, counts: DataFrame, keys: list[str], rows_col: str,
                         split_rows: int | None = None) -> DataFrame | None:
    """Hot-key table from known per-key row counts of the large side.

    For joins whose small side holds each key once (a per-key verdict or
    lookup), the work per key is its large-side row count, which callers
    often have already.
    """
    split_rows = split_rows or _conf_int(spark, SPLIT_ROWS_CONF, DEFAULT_SPLIT_ROWS)
    rows = heavier_than_a_task(counts, rows_col, split_rows)
    if not rows:
        return None
    key_fields = [counts.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField(ROWS, T.IntegerType(), False),
                                        T.StructField(COLS, T.IntegerType(), False)])
    data = [tuple(r[k] for k in keys) + grid_for(r[rows_col], 1, split_rows) for r in rows]
    return spark.createDataFrame(data, schema)
