"""Reading corpus tables and saving intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.session import fresh_path
from kennel.sources.tables import table_path

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

# The blanks that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The ``documents`` table of a data folder, kept to ``columns`` if given."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return docs.select(*(columns or DOCUMENT_SCHEMA.fieldNames()))


def read_labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labels")).select("doc_id", label)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    It cuts the lineage as a checkpoint does, but the files are compressed and
    later reads take only the columns they need.
    """
    path = fresh_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; a null id gives 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(0)).cast("int")


def words(text: Column) -> Column:
    """The words of a text: its longest runs without ``BLANKS``; none for NULL."""
    plain = F.translate(F.coalesce(text, F.lit("")), BLANKS[1:], " " * (len(BLANKS) - 1))
    return F.array_remove(F.split(plain, " "), "")


def bounded_sample(df: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``df`` picked by a hash of ``doc_id``, or all if there are fewer."""
    share = 0.95 * most / max(df.count(), 1)
    if share >= 0.95:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, y) of about ``most`` labelled documents.

    Rows without an id or a label are left out; a document with several labels
    has their mean. The picked ids are few enough to broadcast, so the texts
    are read once and not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    picked = bounded_sample(known.groupBy("doc_id").agg(F.avg(label).alias("y")), most)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "y")
