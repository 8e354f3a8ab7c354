"""Pack documents into training sequences with a grouping genetic algorithm.

Which documents share a sequence is a grouping problem, so the algorithm works
on whole sequences instead of single documents. A crossover injects well-filled
sequences of one packing into another, removes what is then there twice, and
puts the displaced documents where they fit best. Good groups survive intact.

Documents are spread at random over blocks that fit in memory. Several islands
pack each block on their own, in separate tasks. Between rounds each island
hands its best packing to its neighbour, then the best one of the block wins.
The emptiest sequences of all blocks are packed again together, until they fit
into one block. Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm.corpus import read_documents, saved
from kennel.llm.tokens import encoder

SEQUENCE = 4096
END = 1
TOKENIZER = "word_bpe_49k.json"
BLOCK_PIECES = 8192
ISLANDS = 3
ROUNDS = 2
POPULATION = 4
GENERATIONS = 8
SEED = 11
# One of so many of a block's sequences, the emptiest ones, is packed again with those of other blocks.
LOOSE_SHARE = 8

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKINGS = "block int, island int, lengths array<int>, bins array<long>"


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """The token pieces of ``docs`` (doc_id, text): one each, or several of a text longer than ``length``.

    A text's ids end with ``END``; a NULL or empty text has only that.
    """
    end = np.array([END], "<u4").tobytes()

    def pieces(batches):
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer).encode(batch.column("text"))):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * length)):
                    cut = ids[at:at + 4 * length]
                    rows.append((doc, n, at // 4, len(cut) // 4, zlib.crc32(cut)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


class Packing:
    """Sequences as lists of items, with the free room of each."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity, self.bins = lengths, capacity, []

    def room(self, items: list[int]) -> int:
        return self.capacity - sum(self.lengths[i] for i in items)

    def place(self, items: list[int]) -> None:
        """Best fit: each item goes where the least room is left over, else into a new sequence."""
        rooms = sorted((self.room(b), n) for n, b in enumerate(self.bins))
        for i in items:
            size = self.lengths[i]
            at = bisect_left(rooms, (size, -1))
            if at < len(rooms):
                room, n = rooms.pop(at)
                self.bins[n].append(i)
            else:
                room, n = self.capacity, len(self.bins)
                self.bins.append([i])
            if room > size:
                insort(rooms, (room - size, n))

    def fitness(self) -> tuple[int, float]:
        """Fewer sequences are better; among as many, uneven filling is, as it leaves usable room."""
        return -len(self.bins), sum((1 - self.room(b) / self.capacity) ** 2 for b in self.bins)

    def crossed(self, other: Packing, rng: np.random.Generator) -> Packing:
        """A copy with some of the best-filled sequences of ``other`` injected."""
        full = sorted(other.bins, key=other.room)[:max(1, len(other.bins) // 2)]
        chosen = [full[k] for k in np.flatnonzero(rng.random(len(full)) < 0.5)] or full[:1]
        injected = {i for b in chosen for i in b}
        child = Packing(self.lengths, self.capacity)
        displaced = []
        for b in self.bins:
            if injected.isdisjoint(b):
                child.bins.append(list(b))
            else:
                displaced += [i for i in b if i not in injected]
        # The emptiest sequences are opened too, so that their items can fill gaps elsewhere.
        child.bins.sort(key=child.room)
        for _ in range(min(3, len(child.bins))):
            displaced += child.bins.pop()
        child.bins += [list(b) for b in chosen]
        child.place(sorted(displaced, key=self.lengths.__getitem__, reverse=True))
        return child

    def numbers(self) -> list[int]:
        """Each item's sequence."""
        found = [0] * len(self.lengths)
        for n, b in enumerate(self.bins):
            for i in b:
                found[i] = n
        return found


def evolve(lengths: list[int], elites: list[list[int]], rng: np.random.Generator,
           capacity: int = SEQUENCE) -> Packing:
    """The best packing after some generations, from ``elites`` and fresh best-fit packings."""
    population = []
    for numbers in elites:
        p = Packing(lengths, capacity)
        p.bins = [[] for _ in range(max(numbers, default=-1) + 1)]
        for i, n in enumerate(numbers):
            p.bins[n].append(i)
        population.append(p)
    while len(population) < POPULATION:
        p = Packing(lengths, capacity)
        # Longest first, the order a little disturbed so that the packings differ.
        noise = rng.normal(1, 0.02 * len(population), len(lengths))
        p.place(np.argsort(-np.array(lengths) * noise, kind="stable").tolist())
        population.append(p)
    least = -(-sum(lengths) // capacity)
    for _ in range(GENERATIONS):
        population.sort(key=Packing.fitness, reverse=True)
        if len(population[0].bins) <= least:
            break
        a, b = rng.permutation(POPULATION)[:2]
        population[-1] = population[a].crossed(population[b], rng)
    return max(population, key=Packing.fitness)


def packed_blocks(pieces: DataFrame, blocks: int, turn: int, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and whether their sequence is ``__loose``: among its block's emptiest.

    ``pieces`` has an ``__item`` number and, unless NULL, the sequence ``__old`` it lies in. Such sequences stay in
    one block and are an elite from the start, so the result never has more of them.
    """
    pieces = pieces.withColumn("__block", F.pmod(F.xxhash64(
        F.lit(SEED), F.coalesce("__old", "__item")), F.lit(blocks)).cast("int"))

    def island(keys, rows):
        block, number = (k.as_py() for k in keys)
        lengths = rows.column("lengths")[0].as_py()
        elites = sorted(np.unique(b, return_inverse=True)[1].tolist() for b in rows.column("bins").to_pylist() if b)
        best = evolve(lengths, elites, np.random.default_rng([SEED, turn, block, number, len(elites)]), capacity)
        return pa.table({"block": pa.array([block], pa.int32()), "island": pa.array([number], pa.int32()),
                         "lengths": pa.array([lengths], pa.list_(pa.int32())),
                         "bins": pa.array([best.numbers()], pa.list_(pa.int64()))})

    def placed(keys, rows, best):
        # Among the islands' packings the one with the fewest sequences wins.
        numbers = np.array(min(best.column("bins").to_pylist(), key=lambda b: (max(b), b)), np.int64)
        rows = rows.sort_by("__item")
        lengths = rows.column("length").to_numpy()
        order = np.argsort(numbers, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        first = np.append(True, np.diff(numbers[order]) > 0)
        offset = np.empty_like(starts)
        offset[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
        filled = np.bincount(numbers, lengths)
        emptiest = np.argsort(filled, kind="stable")[:max(len(filled) // LOOSE_SHARE, 1)]
        loose = np.isin(numbers, emptiest[filled[emptiest] < capacity])
        return (rows.drop_columns(["__item", "__old", "__block"])
                .append_column("sequence_id", pa.array((turn << 56) + (keys[0].as_py() << 32) + numbers))
                .append_column("offset", pa.array(offset)).append_column("__loose", pa.array(loose)))

    packings = pieces.groupBy(F.col("__block").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("__item", "length", "__old"))).alias("items"))
    packings = packings.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.transform("items", lambda p: p["length"].cast("int")).alias("lengths"),
        F.filter(F.transform("items", lambda p: p["__old"]), lambda old: old.isNotNull()).alias("bins"))
    for number in range(ROUNDS):
        if number:
            # Every island goes on with its own best packing and its neighbour's.
            packings = packings.withColumn("island", F.explode(F.array(
                "island", (F.col("island") + 1) % ISLANDS)))
        packings = saved(packings.groupBy("block", "island").applyInArrow(island, PACKINGS), "pack-islands")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema
                     if f.name not in ("__item", "__old", "__block"))
    return pieces.groupBy("__block").cogroup(packings.groupBy("block")).applyInArrow(
        placed, f"{kept}, sequence_id long, offset long, __loose boolean")


def pack(pieces: DataFrame, capacity: int = SEQUENCE, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence.

    A piece is a row with its ``length``, from 1 to ``capacity``. Sequence
    numbers are unique but not consecutive. NULL ids and repeated rows are
    packed like any others; columns with the added names are replaced. An empty
    input gives no rows.
    """
    numbered = {"__item": F.monotonically_increasing_id(), "__old": F.lit(None).cast("long")}
    pieces = saved(pieces.drop("sequence_id", "offset").withColumns(numbered), "pack-pieces")
    count, turn, full = pieces.count(), 0, []
    while count > block_pieces:
        rows = saved(packed_blocks(pieces, -(-count // block_pieces), turn, capacity), "pack-sequences")
        before, count = count, rows.where("__loose").count()
        if 2 * count > before:
            # Blocks of hardly more than a sequence are left as they are.
            return reduce(DataFrame.unionByName, full, rows).drop("__loose")
        full.append(rows.where("NOT __loose"))
        loose = rows.where("__loose").withColumns({**numbered, "__old": F.col("sequence_id")})
        pieces = saved(loose.drop("sequence_id", "offset", "__loose"), "pack-loose")
        turn += 1
    return reduce(DataFrame.unionByName, full, packed_blocks(pieces, 1, turn, capacity)).drop("__loose")


def document_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in packed sequences of at most 4096 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(saved(token_pieces(read_documents(spark, root, "doc_id", "text"), path), "token-pieces"))
