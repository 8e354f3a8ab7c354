"""Token totals by source, language and tokenizer version, kept up to date by changes.

Recounting a corpus after every delivery would read all of it. Instead each
delivery is a batch of signed changes: an inserted document adds its tokens, a
deleted one takes them away, and a revised one does both. A batch is summed to
one row per group and written with its number. Totals are the sum over all
batches.

Committing a batch again takes the place of the earlier attempt, so a run that broke off or was sent
twice changes nothing.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm.corpus import id_remainder, read_documents, saved
from kennel.llm.tokens import encoder
from kennel.session import fresh_path

GROUP = ["source", "lang", "version"]
DELTAS = "source string, lang string, version string, documents long, tokens long, batch long, attempt long"
TOKENIZER = "word_bpe_49k.json"
# Documents are delivered in so many parts, by id.
PARTS = 10


def with_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with the ``tokens`` of each whole text (0 for NULL) and the tokenizer's ``version``."""
    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([len(ids) // 4 for ids in encoder(tokenizer).encode(texts.tolist())], dtype="int64")

    version = os.path.splitext(os.path.basename(tokenizer))[0]
    return docs.withColumns({"tokens": counted(F.col(text)), "version": F.lit(version)})


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None,
                   revised: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One table of changes with a ``sign`` from counted documents; ``revised`` is (old rows, new rows)."""
    old, new = revised or (None, None)
    parts = [df.select(*GROUP, "tokens", F.lit(sign).alias("sign"))
             for df, sign in ((inserted, 1), (deleted, -1), (old, -1), (new, 1)) if df is not None]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    return changes


def committed(spark: SparkSession, path: str) -> DataFrame:
    """The sums of every batch's latest attempt."""
    try:
        rows = spark.read.schema(DELTAS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DELTAS)
    latest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return rows.join(latest, ["batch", "attempt"])


def commit(changes: DataFrame, path: str, batch: int) -> None:
    """Write the sums of a batch of signed changes; an earlier commit of the same batch no longer counts.

    NULL sources and languages are groups of their own, and NULL token counts
    add a document without tokens. The sums are one small file, which appears at
    once, so totals read meanwhile are those from before or after.
    """
    spark = changes.sparkSession
    attempt = (committed(spark, path).where(F.col("batch") == batch).agg(F.max("attempt")).first()[0] or 0) + 1
    sums = changes.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"),
        F.coalesce(F.sum(F.col("sign") * F.col("tokens")), F.lit(0)).cast("long").alias("tokens"))
    # A group of nothing, so that a batch without changes takes the place of an earlier attempt as well.
    nothing = spark.createDataFrame([(None, None, None, 0, 0)], sums.schema)
    (sums.union(nothing).withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt).cast("long")})
     .repartition(1).write.mode("append").parquet(path))


def totals(spark: SparkSession, path: str) -> DataFrame:
    """(source, lang, version, documents, tokens) over all committed batches, without emptied groups."""
    return (committed(spark, path).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where((F.col("documents") != 0) | (F.col("tokens") != 0)))


def deliveries(docs: DataFrame, tokenizer: str) -> list[tuple[int, DataFrame]]:
    """(batch, signed changes) that add up to every document of ``docs`` once.

    Part 0 first comes as drafts, the first half of each text without a
    language, and is revised in the second batch. Part 1 is deleted in the
    second batch and comes again in the third. The second batch is sent twice.
    """
    docs = docs.withColumns({"part": id_remainder(F.col("doc_id"), PARTS), "draft": F.lit(False)})
    drafts = docs.where("part = 0").withColumns({
        "lang": F.lit(None).cast("string"), "draft": F.lit(True),
        "text": F.substring("text", F.lit(1), F.floor(F.length("text") / 2).cast("int"))})
    # Each text is tokenized once, however many batches it is part of.
    counted = saved(with_tokens(docs.unionByName(drafts), tokenizer).select(*GROUP, "tokens", "part", "draft"), "token-counts")
    drafts, docs = counted.where("draft"), counted.where("NOT draft")
    half = PARTS // 2
    first = signed_changes(inserted=docs.where(F.col("part").between(1, half)).unionByName(drafts))
    second = signed_changes(inserted=docs.where(F.col("part") > half), deleted=docs.where("part = 1"),
                            revised=(drafts, docs.where("part = 0")))
    third = signed_changes(inserted=docs.where("part = 1"))
    return [(1, first), (2, second), (2, second), (3, third)]


def document_token_totals(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after all ``deliveries``.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    rollup = fresh_path(spark, "token-totals")
    for batch, changes in deliveries(read_documents(spark, root, "doc_id", "source", "lang", "text"), path):
        commit(changes, rollup, batch)
    return totals(spark, rollup)
