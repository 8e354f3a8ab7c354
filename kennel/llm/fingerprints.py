"""Fingerprint documents by closed syncmers, anchors that do not depend on context.

A window of words is an anchor if its smallest inner pair of words, by hash,
is the first or the last one. Whether a window is chosen depends on its own
words alone, so two texts that share a passage choose the same anchors in it,
wherever it stands, and an edit changes only the anchors that it touches.
A document's fingerprint has all its anchors with their places, so a passage
that two documents share can be found in both, however short it is.

All work is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kennel.llm.corpus import read_documents, saved, words

# Words in a window; its inner windows have two.
WINDOW = 5


def with_anchors(docs: DataFrame, text: str = "text", name: str = "anchors") -> DataFrame:
    """``docs`` with the anchors of each whole text in order, as an array of (place, hash).

    ``place`` is the number of the anchor's last word, from 0. Marks before the
    first word let texts shorter than a window have anchors too, and the first
    word always ends one. A NULL or wordless text has none. An existing column
    of that name is replaced.
    """
    marks = F.array(*[F.lit("")] * (WINDOW - 1))
    # The steps are columns of their own: inside a lambda an expression would be computed per word.
    docs = docs.withColumn("__marked", F.concat(marks, words(F.col(text))))
    marked = F.col("__marked")
    docs = docs.withColumn("__pairs", F.transform(
        F.sequence(F.lit(0), F.size(marked) - 2), lambda i: F.xxhash64(F.get(marked, i), F.get(marked, i + 1))))
    return docs.withColumn(name, chosen_windows(F.col("__pairs"))).drop("__marked", "__pairs")


def chosen_windows(pairs: Column) -> Column:
    """The closed syncmers among the windows over the hashes of neighbouring words."""
    last = WINDOW - 2

    def window(x: Column, i: Column) -> Column:
        inner = [F.get(pairs, i + k) for k in range(1, last)]
        end = F.get(pairs, i + last)
        edge = (i == 0) | (F.least(x, end) <= F.least(*inner))
        return F.when(end.isNotNull() & edge, F.struct(i.alias("place"), F.hash(x, *inner, end).alias("hash")))

    return F.filter(F.transform(pairs, window), lambda a: a.isNotNull())


def hashes(anchors: Column) -> Column:
    """The distinct hashes of the anchors."""
    return F.array_distinct(anchors["hash"])


def likeness(a: Column, b: Column) -> Column:
    """The share of common anchors, 0 to 1, from the distinct hashes of two texts; 1 if both have none."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every == 0, 1.0).otherwise(common / every)


def as_text(anchors: Column) -> Column:
    """Anchors in order as a string of 16 hexadecimal digits each: eight of the place, eight of the hash."""
    def digits(a: Column) -> Column:
        both = F.shiftleft(a["place"].cast("long"), 32).bitwiseOR(a["hash"].cast("long").bitwiseAND(0xFFFFFFFF))
        return F.lpad(F.hex(both), 16, "0")

    return F.array_join(F.transform(anchors, digits), "")


def previous_documents(ids: DataFrame) -> DataFrame:
    """(doc_id, digest, before, before_digest, before_chars): who has each document as its next one.

    The next document is the one with the next lower ``doc_id``, and after the
    lowest (or a NULL) the highest. Documents with the same id are ordered by
    digest; repeated rows count as one. The ids are cut into slices, as many as
    shuffles have partitions, so no task sorts them all.
    """
    order = [F.desc_nulls_last("doc_id"), F.asc("digest")]
    # Written, so that a repeated task finds every id in its slice again.
    ids = saved(ids.groupBy("doc_id", "digest").agg(F.max("n_chars").alias("n_chars"))
                .repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "fingerprint-ids")
    own = F.struct("doc_id", "digest", "n_chars")
    ids = ids.withColumn("before", F.lag(own).over(Window.partitionBy("slice").orderBy(*order)))
    rank = F.struct(F.coalesce(-F.col("doc_id"), F.lit(2 ** 63 - 1)), F.col("digest"))
    ends = ids.groupBy("slice").agg(F.max_by(own, rank).alias("end"))
    # One row per slice: the last document of the slice before it, and of the last slice for the first.
    line = Window.orderBy("slice")
    ends = ends.select("slice", F.coalesce(F.lag("end").over(line), F.last("end").over(
        line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("end"))
    before = F.coalesce("before", "end")
    return ids.join(F.broadcast(ends), "slice").select(
        "doc_id", "digest", before["doc_id"].alias("before"), before["digest"].alias("before_digest"),
        before["n_chars"].alias("before_chars"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text has its last third replaced by the beginning of the next
    document's. ``near_edited`` and ``near_next`` tell how alike the document is
    to its edited text and to the next document.
    """
    docs = read_documents(spark, root, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    # Id and digest as one key that is never NULL. Both joins and the grouping deal by it, so the texts and
    # what travels of the next documents are shuffled once each.
    key = lambda doc_id, digest: F.concat_ws(" ", doc_id, digest)
    neighbours = previous_documents(docs.select("doc_id", "digest", F.length("text").alias("n_chars"))).select(
        key("doc_id", "digest").alias("after"), F.col("before").alias("doc_id"),
        key("before", "before_digest").alias("before"), "before_chars")
    texts = docs.select(key("doc_id", "digest").alias("key"), "text")
    following = (with_anchors(texts.join(neighbours, F.col("key") == F.col("after")))
                 .select("before", F.struct(
                     "doc_id", F.substring("text", F.lit(1), F.floor(F.col("before_chars") / 3).cast("int")).alias("head"),
                     hashes(F.col("anchors")).alias("hashes")).alias("next"))
                 .groupBy("before").agg(F.any_value("next").alias("next")))
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), (n - F.floor(n / 3)).cast("int")), F.col("next.head"))
    both = (texts.join(following, F.col("key") == F.col("before"))
            .select("next.doc_id", "text", n.cast("long").alias("n_chars"), edited.alias("edited"),
                    F.col("next.hashes").alias("next_hashes")))
    both = with_anchors(with_anchors(both), "edited", "edited_anchors").withColumns({
        "hashes": hashes(F.col("anchors")), "edited_hashes": hashes(F.col("edited_anchors"))})
    return both.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("anchors")).alias("fingerprint"), as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
