"""Shards hold every row once and keep their rows when one is added; mixes meet their targets."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kennel.llm import mixing
from kennel.llm.corpus import saved
from kennel.llm.sharding import rendezvous_shard, write_shards


def test_shards_keep_all_rows_with_gapless_slots(odd, scratch):
    rows = write_shards(odd, f"{scratch}/s", shards=3, bucket_bytes=10_000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in odd.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_an_added_shard_takes_rows_only_into_itself(spark):
    both = spark.range(2000).select(rendezvous_shard(F.col("id"), 7).alias("a"), rendezvous_shard(F.col("id"), 8).alias("b"))
    assert all(r.a == r.b or r.b == 7 for r in both.collect())


def test_empty_table_gives_no_shards(empty, scratch):
    assert write_shards(empty, f"{scratch}/s").count() == 0


def filled_by_hand(sizes, weights=(5, 2, 1)):
    """Targets by sharing the excess again and again until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight, full = {s: weights[i % 3] for i, s in enumerate(names)}, {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_ = [s for s in names if s not in full]
        shares = {s: rest * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s: 3 * sizes[s] for s in open_ if shares[s] > 3 * sizes[s]}
        if not over:
            return full | shares
        full |= over


def test_targets_and_taken_words(spark):
    rows = [(i, "w " * (1 + i % 13), s) for s, n in (("a", 20), ("b", 400), ("c", 30), (None, 200)) for i in range(n)]
    docs = saved(mixing.measured(spark.createDataFrame(rows, "doc_id long, text string, source string")), "mix-test")
    got = mixing.mix(docs, mixing.mix_plan(docs)).groupBy("source").agg(
        F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
        F.max("copies").alias("copies"), F.sum("size").alias("size")).collect()
    want = filled_by_hand({r.source: r["size"] for r in got})
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and r.copies <= 3
        assert abs(r.taken - r.target) <= 13


def test_repeated_rows_are_taken_as_often_as_they_fit(spark):
    # One source holds the same row 500 times; its target lies amid them.
    rows = [(1, "w " * 20, "a")] * 500 + [(k, "w " * 10, s) for s in "bc" for k in range(2, 202)]
    docs = saved(mixing.measured(spark.createDataFrame(rows, "doc_id long, text string, source string")), "mix-test")
    got = mixing.mix(docs, mixing.mix_plan(docs, most_epochs=1), most_epochs=1).groupBy("source").agg(
        F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.count("*").alias("rows")).collect()
    assert {r.source: r.rows for r in got} == {"a": 500, "b": 200, "c": 200}
    assert all(abs(r.taken - r.target) <= 20 for r in got)


def test_columns_with_the_names_of_the_plan_stay(spark, odd):
    clashing = mixing.measured(odd).drop("text").withColumns({c: F.lit(5) for c in ("epochs", "cut", "cut_range", "closing", "part", "s", "rest")})
    got = mixing.mix(clashing, mixing.mix_plan(clashing))
    assert got.count() == odd.count() and {r.epochs + r.cut + r.closing for r in got.collect()} == {15}


def test_odd_and_empty_tables_are_mixed(odd, empty):
    for docs in (odd, empty):
        rows = mixing.measured(docs).drop("text")
        assert mixing.mix(rows, mixing.mix_plan(rows)).count() == docs.count()
