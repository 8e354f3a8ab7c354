"""The salted join gives exactly the plain join's rows, however keys are spread."""

from collections import Counter

import pytest
from pyspark.sql import types as T

from kennel.operators.skew import SPLIT_ROWS_CONF, grid_for, hot_keys, salted_join

BIG = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
SMALL = T.StructType([T.StructField("k", T.LongType()), T.StructField("w", T.StringType())])


@pytest.fixture()
def tiny_budget(spark):
    spark.conf.set(SPLIT_ROWS_CONF, "4")
    yield
    spark.conf.unset(SPLIT_ROWS_CONF)


def frames(spark):
    # One key dominates the large side and repeats on the small side too.
    big = [(1, f"a{i % 7}") for i in range(60)] + [(2, "b"), (2, "b"), (None, "n"), (3, "c")]
    small = [(1, f"x{i}") for i in range(9)] + [(2, "y"), (None, "z"), (4, "q")]
    return spark.createDataFrame(big, BIG), spark.createDataFrame(small, SMALL)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_equals_plain(spark, tiny_budget, how):
    big, small = frames(spark)
    hot = hot_keys(big, small, ["k"])
    assert hot is not None and {r.k for r in hot.collect()} == {1}
    got = Counter(tuple(r) for r in salted_join(big, small, "k", how, hot=hot).collect())
    want = Counter(tuple(r) for r in big.join(small, "k", how).collect())
    assert got == want


def test_grid_keeps_buckets_near_budget():
    a, b = grid_for(16_000, 2_000, 2_000_000)
    assert b == 2 and a * b >= 16_000 * 2_000 / 2_000_000
    assert grid_for(10, 1, 2_000_000) == (1, 1)
    assert grid_for(5_000_000, 1, 2_000_000) == (3, 1)


def test_equal_rows_of_a_hot_key_are_spread(spark):
    big = spark.range(20_000).selectExpr("1L AS k", "'same' AS v")
    small = spark.createDataFrame([(1, "x")], SMALL)
    hot = hot_keys(big, small, ["k"], split_rows=1_000)
    joined = salted_join(big, small, "k", hot=hot)
    assert joined.count() == 20_000
    sizes = [len(p) for p in joined.select("k").rdd.glom().collect()]
    assert max(sizes) < 5_000
