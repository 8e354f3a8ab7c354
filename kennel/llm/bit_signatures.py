"""Find texts whose SimHash fingerprints differ in few bits, by variants with one bit left out.

Every shingle of three words votes on each of 64 bits; a text's fingerprint has
the bits that more than half of its shingles set. An edit changes few votes, so
near copies differ in few bits. Two fingerprints are linked if ``MOST_BITS`` or
fewer differ.

Cut in two halves, linked fingerprints differ in at most one bit of one half.
So every fingerprint is entered under all variants of its halves with one bit
left out: linked ones meet under an equal variant, and an equality join finds
them. All that meet are compared on their 64 bits.

A large family of near copies meets under the same variants. Such a group isn't
compared pair by pair but entered again under variants of the half that is still
open, and then of the quarter. A group that agrees in all but an eighth and three
bits has at most 2,048 members, whatever the size of the corpus.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.llm.corpus import read_documents, saved
from kennel.operators.graph import connected_components

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
# Members of a group that are compared with each other in one step.
GROUP_MEMBERS = 16_384
# Shingles whose votes are counted at once.
COUNTED = 1 << 16


def fingerprint(text: str | None) -> int:
    """The 64 bits, as a signed number, that over half of a whole text's shingles set.

    Words are runs without ASCII blanks, with A-Z lower-cased. A text of one or
    two words is one shingle; a NULL or wordless text has no bit set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < SHINGLE_WORDS:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS))))
    # Big-endian, so that the bits unpack in the order in which they are written.
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64).astype(">u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), COUNTED):
        votes += np.unpackbits(hashes[k:k + COUNTED].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


@F.arrow_udf(T.LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t) for t in texts.to_pylist()], pa.int64())


def variants(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (key, low, fp) under all variants of their open bits, ``width`` of them from bit ``low`` on.

    A variant is one half of the open bits without one of them; the other half stays open.
    """
    half = width // 2
    choices = [F.struct(F.lit(start).alias("start"), F.lit(half - start).alias("open"), F.lit(k).alias("bit"),
                        F.lit(((1 << half) - 1) & ~(1 << k)).cast("long").alias("kept"))
               for start in (0, half) for k in range(half)]
    entered = rows.withColumn("v", F.explode(F.array(*choices)))
    bits = F.call_function("shiftrightunsigned", F.col("fp"), F.col("low") + F.col("v.start"))
    return entered.select(F.xxhash64("key", "v.start", "v.bit", bits.bitwiseAND(F.col("v.kept"))).alias("key"),
                          (F.col("low") + F.col("v.open")).alias("low"), "fp")


def holding_links(members: np.ndarray) -> list[tuple[int, int]]:
    """As many links between the fingerprints as hold all that are linked, also through others, together."""
    bits, links = members.view(np.uint64), []
    while len(bits):
        reached, bits = [bits[0]], bits[1:]
        while reached and len(bits):
            one = reached.pop()
            near = np.bitwise_count(bits ^ one) <= MOST_BITS
            reached += list(bits[near])
            links += [(one, other) for other in bits[near]]
            bits = bits[~near]
    return links


def linked_groups(groups):
    for batch in groups:
        links = [link for members in batch.column("members") for link in holding_links(members.values.to_numpy())]
        yield pa.RecordBatch.from_arrays(
            list(pa.array(np.array(links, np.uint64).reshape(-1, 2).view(np.int64)[:, k]) for k in (0, 1)), ["a", "b"])


def links(found: DataFrame, group_members: int = GROUP_MEMBERS) -> DataFrame:
    """(a, b): links between the distinct fingerprints ``found`` (fp) that hold every family together."""
    rows, width, groups = found.select(F.lit(0).cast("long").alias("key"), F.lit(0).alias("low"), "fp"), 64, []
    while width > 8:
        entered, width = variants(rows, width), width // 2
        # Few variants have several members, so this one shuffle leaves a small table.
        members = F.count("*").over(Window.partitionBy("key"))
        met = saved(entered.withColumn("n", members).where("n > 1"), "signature-groups")
        last = width == 8
        groups.append(met if last else met.where(F.col("n") <= group_members))
        rows = met.where(F.col("n") > group_members).drop("n")
        if last or rows.isEmpty():
            break
    members = [g.groupBy("key").agg(F.sort_array(F.collect_list("fp")).alias("members")).select("members") for g in groups]
    # Equal halves meet under many variants, in the same company.
    return reduce(DataFrame.union, members).distinct().mapInArrow(linked_groups, "a long, b long")


def families(docs: DataFrame, group_members: int = GROUP_MEMBERS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that can be reached by links from the
    document, its own included; NULL ids take part in links but give none.
    NULL, empty and blank texts share the fingerprint 0 and are linked as any
    other. Repeated rows are kept; an empty table gives no rows.
    """
    rows = saved(docs.select("doc_id", fingerprints("text").alias("fp")), "signatures")
    firsts = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "signature-firsts")
    joined = connected_components(saved(links(firsts, group_members), "signature-links"), "a", "b")
    known = firsts.join(joined.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(known.join(smallest, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def document_families(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its family of near copies."""
    return families(read_documents(spark, root, "doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
