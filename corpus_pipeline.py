"""Turn a raw corpus into packed training sequences.

Toxic and poor documents go, one document of every family of near copies stays,
sources are mixed to their target weights, and the result is packed. Every
stage is a function of (spark, docs, data_folder); its result is written as
Parquet and read back as the next stage's documents.

Stages take NULLs in any column. A NULL or empty text is judged by what the
models make of no words at all, is no near copy of anything, is taken by the mix
without adding to it, and is packed as its end mark alone. Of repeated rows the
near-copy stage keeps one. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm import mixing, near_copies, packing, quality, toxicity
from kennel.llm.corpus import read_documents, read_labels, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    machine = toxicity.train(docs, read_labels(spark, root, "toxic"))
    scored = toxicity.with_toxicity(docs, machine, score="__score")
    return scored.where(F.col("__score") < toxicity.THRESHOLD).drop("__score")


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality reaches the threshold."""
    network = quality.train(docs, read_labels(spark, root, "quality"))
    scored = quality.with_quality(docs, network, score="__score")
    return scored.where(F.col("__score") >= quality.THRESHOLD).drop("__score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every family of near copies."""
    return near_copies.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them, up to three times."""
    measured = mixing.measured(docs)
    plan = mixing.mix_plan(saved(measured.select("source", "size", "weight", "draw"), "mix-sizes"))
    mixed = mixing.mix(measured, plan).where("copies > 0")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token pieces of all documents with their places in sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    return packing.pack(saved(packing.token_pieces(docs, path), "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
