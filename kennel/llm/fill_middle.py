"""Move a piece out of the middle of texts, so that a model learns to fill gaps.

A text is cut in two places, and its middle is put last. Cuts fall between
units: a run of the letters A-Z, or any other single character. The text is
searched for them eight bytes at a time: its UTF-8 bytes are viewed as 64-bit
numbers, arithmetic on whole numbers marks each byte that ends a unit, and the
marks of every number are counted. A search in the running sum finds the number
that holds a cut, and its lowest marks are taken off one by one.

Python only finds the places. Spark puts the pieces together, and marks before
them tell where each one belongs, so the text can be restored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.llm.corpus import read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts so many are rearranged, and of 100 of those so many have their suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
OWN_COLUMNS = ("units", "form", "prefix_chars", "middle_chars", "output")


def in_every_byte(value: int) -> np.uint64:
    return np.uint64(value * 0x0101010101010101)


TOP, LOW_SEVEN, CASE = in_every_byte(0x80), in_every_byte(0x7F), in_every_byte(0x20)
# Adding these sets a byte's top bit from the letter a on, and from the sign after z on.
FROM_A, AFTER_Z = in_every_byte(0x80 - ord("a")), in_every_byte(0x80 - ord("z") - 1)
ONE, BYTE, REST = np.uint64(1), np.uint64(8), np.uint64(56)


def next_byte(marks: np.ndarray) -> np.ndarray:
    """Every byte's mark moved to the byte before it."""
    moved = marks >> BYTE
    moved[:-1] |= marks[1:] << REST
    return moved


def unit_ends(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that ends a unit, for text bytes viewed as numbers. Zero bytes are units."""
    folded = (words & LOW_SEVEN) | CASE
    letters = (folded + FROM_A) & ~(folded + AFTER_Z) & ~words & TOP
    # Bytes after the first of a character are 10xxxxxx.
    inside = words & ~(words << ONE) & TOP
    return TOP & ~next_byte(inside) & ~(letters & next_byte(letters))


def cut_places(raw: bytes, first: int, second: int) -> tuple[int, int, int]:
    """The number n of units, and the bytes before the two cuts, which stand after first and second mod n + 1 units."""
    filling = 8 - len(raw) % 8
    ends = unit_ends(np.frombuffer(raw + bytes(filling), "<u8"))
    counts = np.bitwise_count(ends)
    total = np.cumsum(counts, dtype=np.int64)
    n = int(total[-1]) - filling

    def place(units: int) -> int:
        if not units:
            return 0
        word = int(np.searchsorted(total, units))
        marks = int(ends[word])
        for _ in range(units - int(total[word]) + int(counts[word]) - 1):
            marks &= marks - 1
        return 8 * word + (marks & -marks).bit_length() // 8

    one, other = sorted((first % (n + 1), second % (n + 1)))
    return n, place(one), place(other)


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("units", "one", "other")]))
def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = [cut_places(t.encode("utf-8", "surrogatepass"), a, b)
             for t, a, b in zip(texts.to_pylist(), first.to_pylist(), second.to_pylist())]
    columns = np.array(found, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["units", "one", "other"])


def draw(key: Column, number: int, seed: int) -> Column:
    """A number below 2 ** 32 drawn for a key and a seed, from their SHA-256."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digits, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """``docs`` with each whole text rearranged for filling in its middle.

    Added columns: ``units``, the number of units; ``form``, which is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``;
    ``prefix_chars`` and ``middle_chars``, NULL for plain; and ``output``.
    Columns of ``docs`` with these names are replaced. Key and seed alone
    decide form and cuts, so a new seed gives each pass over a corpus new ones.
    Texts that are NULL (taken as empty), empty or hold one of the marks stay
    plain. A NULL key is one key; repeated rows give the same output.
    """
    keys = F.col(f"`{key}`")
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((whole == "") | marked | (draw(keys, 3, seed) % 100 >= REARRANGED), "plain")
            .when(draw(keys, 4, seed) % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    # A text whose own column is called output is still needed after that column is replaced.
    found = docs.withColumns({"__text": whole, "__form": form, "__cuts": cuts(whole, draw(keys, 1, seed), draw(keys, 2, seed))})
    raw, one, other = F.col("__text").cast("binary"), F.col("__cuts.one"), F.col("__cuts.other")
    piece = lambda start, length: F.substring(raw, (start + 1).cast("int"), length.cast("int")).cast("string")
    found = found.withColumns({"__prefix": piece(F.lit(0), one), "__middle": piece(one, other - one),
                               "__suffix": piece(other, F.octet_length("__text"))})
    prefix, suffix = F.concat(F.lit(PREFIX), "__prefix"), F.concat(F.lit(SUFFIX), "__suffix")
    middle = F.concat(F.lit(MIDDLE), "__middle")
    moved = F.col("__form") != "plain"
    return found.withColumns({
        "units": F.col("__cuts.units"), "form": F.col("__form"),
        "prefix_chars": F.when(moved, F.length("__prefix").cast("long")),
        "middle_chars": F.when(moved, F.length("__middle").cast("long")),
        "output": F.when(~moved, F.col("__text")).when(F.col("__form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)),
    }).drop("__text", "__form", "__cuts", "__prefix", "__middle", "__suffix")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    piece = lambda k: F.get(pieces, F.lit(k))
    return (F.when(form == "psm", F.concat(piece(1), piece(3), piece(2)))
            .when(form == "spm", F.concat(piece(2), piece(3), piece(1))).otherwise(output))


def document_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form and cuts, with checksums of its rearranged and its restored text."""
    rows = fill_in_middle(read_documents(spark, root, "doc_id", "text"))
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       sha256(F.col("output")).alias("output_sha256"),
                       sha256(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
