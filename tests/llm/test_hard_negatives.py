"""Hard negatives against scoring every pair of rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kennel.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def by_hand(rows, anchors):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    found = []
    for a in anchors:
        scores = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items() if i != a}
        ordered = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ordered if whole[i][0] == whole[a][0]][:5]:
            fits = [i for i in ordered if whole[i][0] != whole[a][0] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(fits[:10], 1)]
    return sorted(found)


def clustered(n, dims, seed, scale=1.0):
    """Vectors around a few centres, some of them repeated, so that cells differ and scores tie."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        v = [scale * (c + rng.gauss(0, 0.2)) / dims for c in centre] if i % 5 else list(rows[i // 2][2]) if i else centre
        rows.append((i, rng.randrange(3), [float(x) for x in v]))
    return rows


@pytest.mark.parametrize("dims, scale, block_rows, block_anchors", [(8, 1, 16_384, 2_048), (7, 1, 60, 5), (6, 5000, 100, 50)])
def test_equals_scoring_all_pairs(spark, dims, scale, block_rows, block_anchors):
    df = spark.createDataFrame(clustered(400, dims, dims, scale), SCHEMA)
    got = hard_negatives(df, F.col("vec_id") % 20 == 0, block_rows=block_rows, block_anchors=block_anchors)
    # Read back, as components have single precision.
    rows = [tuple(r) for r in df.collect()]
    assert sorted(map(tuple, got.collect())) == by_hand(rows, range(0, 400, 20))


def test_unusable_rows_take_no_part(spark):
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0]), (3, 2, [0.95, 0.0]), (3, 2, [0.95, 0.0])]
    odd = [(None, 1, [1.0, 0.0]), (4, None, [0.6, 0.0]), (5, 2, None), (6, 2, [0.6, None]), (7, 2, [0.6, float("nan")]),
           (8, 2, [0.6, float("inf")]), (9, 2, [0.6]), (10, 2, [])]
    rows = spark.createDataFrame(good + odd, SCHEMA)
    got = hard_negatives(rows, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 32768)]
    clashing = rows.withColumns({"block": F.lit(1), "group": F.lit(1), "is_anchor": F.lit(1), "vector": F.lit(1)})
    assert hard_negatives(clashing, F.col("vec_id") == 0).collect() == got
    assert hard_negatives(rows.where("label > 5"), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(rows, F.lit(False)).count() == 0
