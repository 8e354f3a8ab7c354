"""Shuffle a corpus into training shards that stay put when shards are added.

A corpus is larger than any task's memory, so it is shuffled in two passes.
The first scatters every record into a bucket that fits in memory: the record
id picks the shard by rendezvous hashing, and a seeded hash of the record's
place in the input picks one of the shard's buckets, so no key, source or
group of copies can overfill a bucket. The second pass shuffles each bucket
(Fisher-Yates) and writes it. A shard read bucket by bucket is then in random
order.

With rendezvous hashing a record's shard is the one whose hash with the id is
highest. Adding a shard adds one candidate, so a record either stays or moves
to the new shard.

The input must give the same rows in the same order when a task is repeated,
as a scan of files does; save the result of other plans first.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.llm.corpus import read_documents, saved
from kennel.session import fresh_path

SHARDS = 16
SEED = 20_240_229
BUCKET_BYTES = 64 * 1024 * 1024
# Starts of so many buckets are broadcast, some 20 MB; that is enough for 64 TB of texts.
BROADCAST_BUCKETS = 1_000_000
OWN_COLUMNS = ("shard", "bucket", "place", "slot")


def rendezvous_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, whose hash with ``key`` is highest. NULL keys share one."""
    ranks = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda k: F.struct(F.xxhash64(F.lit(SEED), k, key), k.alias("k")))
    return F.array_max(ranks)["k"]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its end; a NULL text has only the end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def fisher_yates(seed: int):
    """Puts one bucket in random order and adds each row's ``place``; a repeated task gives the same."""
    def shuffle(keys, bucket):
        shard, number = (k.as_py() for k in keys)
        order = bucket.column("bucket_row").to_numpy().argsort(kind="stable")
        np.random.default_rng([seed, shard, number]).shuffle(order)
        return (bucket.take(pa.array(order)).drop_columns(["bucket_row"])
                .append_column("place", pa.array(np.arange(len(order), dtype=np.int64))))
    return shuffle


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, key: str = "doc_id",
                 text: str = "text", bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> DataFrame:
    """Shuffle ``docs`` into ``path`` as folders ``shard=<n>`` and return the written rows.

    The result has the columns of ``docs`` and ``shard``, ``bucket``, ``place``
    (row within the bucket) and ``slot`` (row within the shard, from 0 without
    gaps); columns of ``docs`` with these names are replaced. NULLs are kept,
    repeated rows are separate records, and an empty input gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.drop(*(c for c in docs.columns if c.lower() in (*OWN_COLUMNS, "bucket_row")))
    docs = docs.withColumn("shard", rendezvous_shard(F.col(key), shards))
    sizes = docs.groupBy("shard").agg(F.sum(text_bytes(F.col(text))).alias("bytes")).collect()
    buckets = {r["shard"]: math.ceil(r["bytes"] / bucket_bytes) for r in sizes}
    per_shard = F.array(*(F.lit(buckets.get(k, 1)) for k in range(shards)))
    scattered = docs.withColumn("bucket_row", F.monotonically_increasing_id()).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "bucket_row"),
                         F.get(per_shard, F.col("shard"))).cast("int"))
    schema = T.StructType([*(f for f in scattered.schema if f.name != "bucket_row"),
                           T.StructField("place", T.LongType())])
    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(fisher_yates(seed), schema)
    # The explicit order keeps each bucket's own one when rows are sorted by folder.
    (shuffled.sortWithinPartitions("shard", "bucket", "place")
     .write.partitionBy("shard").parquet(path))
    return with_slots(spark.read.schema(schema).parquet(path))


def with_slots(rows: DataFrame) -> DataFrame:
    """Rows read from ``write_shards``' folder with their ``slot``, from their bucket and place in it.

    The buckets' starts are broadcast, so that no text is shuffled again, unless
    there are more than ``BROADCAST_BUCKETS``.
    """
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__start")),
                   "shard-starts")
    if starts.count() <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    return (rows.join(starts, ["shard", "bucket"])
            .withColumn("slot", F.col("__start") + F.col("place")).drop("__start"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shuffled shards, and its shard if there were 17.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` the checksum of
    those bytes (0 for a NULL text). ``law`` names what holds: the id and the
    number of shards alone decide a document's shard.
    """
    docs = read_documents(spark, root, "doc_id", "text")
    rows = write_shards(docs, fresh_path(spark, "shards"))
    return rows.select(
        "doc_id", text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        rendezvous_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
