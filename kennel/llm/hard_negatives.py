"""Find hard negatives: rows of another label that are almost as alike to an anchor as its positives.

All anchors are compared with all rows, in blocks: every task gets some anchors
and some rows. Within a task the rows lie in an inverted multi-index. Vectors
are cut in two halves, each half belongs to the nearest entry of its codebook,
and the two entries name the row's cell. An anchor's inner product with any row
of a cell is at most the sum of two half-scores, each that of the entry plus the
entry's radius. A heap hands out the cells in the order of this bound, and the
search stops once no cell left can change the rows found. So the result is
exact, however well the codebooks fit.

The codebooks are learnt from a bounded sample of ``SAMPLE_ROWS`` rows; all rows
are indexed, and the radii are those of the rows at hand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kennel.llm.corpus import saved

SAMPLE_ROWS = 4096
CODES = 8
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 2_048
POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
STEPS = 256


def nearest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ((codes ** 2).sum(1) - 2 * points @ codes.T).argmin(1)


def codebook(points: np.ndarray, seed: int = 5, rounds: int = 8) -> np.ndarray:
    """At most ``CODES`` centres of the points (k-means)."""
    codes = np.unique(points, axis=0)
    codes = np.random.default_rng(seed).permutation(codes)[:CODES]
    for _ in range(rounds):
        own = nearest(points, codes)
        codes = np.array([points[own == k].mean(0) if (own == k).any() else codes[k] for k in range(len(codes))])
    return codes


class CellIndex:
    """Rows sorted by cell, and how far the rows of each codebook entry lie from it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.cut = books, books[0].shape[1]
        halves = vectors[:, :self.cut], vectors[:, self.cut:]
        own = [nearest(half, book) for half, book in zip(halves, books)]
        # An entry without rows has a radius of minus infinity, which rules its cells out.
        self.radii = [np.full(len(book), -np.inf) for book in books]
        for half, book, k, radius in zip(halves, books, own, self.radii):
            np.maximum.at(radius, k, np.sqrt(((half - book[k]) ** 2).sum(1)))
        cells = own[0] * len(books[1]) + own[1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cells[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, first row, end) of every cell, highest bound first."""
        order, bounds = [], []
        for half, book, radius in zip((anchor[:self.cut], anchor[self.cut:]), self.books, self.radii):
            used = np.isfinite(radius)
            bound = np.where(used, book @ half + np.linalg.norm(half) * np.where(used, radius, 0), -np.inf)
            best = np.argsort(-bound)[:used.sum()]
            order.append(best.tolist())
            bounds.append(bound[best].tolist())
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)] if all(order) else []
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = order[0][i] * len(self.books[1]) + order[1][j]
            # Scores are whole numbers; the part of one makes up for rounding of the bound.
            yield 0.5 - bound * (1 + 1e-9 if bound < 0 else 1 - 1e-9), self.starts[cell], self.starts[cell + 1]
            if j + 1 < len(order[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(order[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))


class Best:
    """The ``most`` best (score, id) between two scores; equal scores are ordered by id."""

    def __init__(self, most: int, low: float = -np.inf, high: float = np.inf):
        self.most, self.low, self.high = most, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= max(self.low, self.needed())) & (scores <= self.high)
        scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
        if len(scores) > 4 * self.most:
            kept = scores >= np.partition(scores, -self.most)[-self.most]
            scores, ids = scores[kept], ids[kept]
        order = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[order], ids[order]

    def needed(self) -> float:
        """The least score that still counts."""
        return self.scores[-1] if len(self.scores) == self.most else -np.inf

    def certain(self, bound: float) -> bool:
        """Whether no row up to ``bound`` can change the result."""
        return bound < max(self.low, self.needed())


def search(index: CellIndex, anchor: np.ndarray, candidates: np.ndarray, wanted: list[Best]) -> None:
    """Fill ``wanted`` with the candidate rows (a mask) that score best with the anchor."""
    scores, ids, rows, step = [], [], 0, STEPS
    for bound, start, end in index.cells(anchor):
        if rows >= step:
            for best in wanted:
                best.add(np.concatenate(scores), np.concatenate(ids))
            scores, ids, rows, step = [], [], 0, 2 * step
        if rows == 0 and all(best.certain(bound) for best in wanted):
            return
        some = candidates[start:end]
        scores.append((index.vectors[start:end] @ anchor)[some])
        ids.append(index.ids[start:end][some])
        rows += end - start
    if rows:
        for best in wanted:
            best.add(np.concatenate(scores), np.concatenate(ids))


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table as rows of whole numbers: the floor of 256 times each component."""
    if not table.num_rows:
        return np.zeros((0, 2))
    flat = table.column("vector").combine_chunks().flatten().to_numpy().astype(float)
    whole = np.floor(256 * flat).reshape(table.num_rows, -1)
    # Products of short vectors stay below 2 ** 24 and are exact in single precision.
    return whole.astype(np.float32) if (whole ** 2).sum(1).max(initial=0) < 2 ** 24 else whole


def positives_in_block(books: list[np.ndarray], most: int):
    def find(keys, anchors, rows):
        found = []
        if anchors.num_rows and rows.num_rows:
            labels = rows.column("label").to_numpy()
            index = CellIndex(rows.column("vec_id").to_numpy(), labels, matrix(rows), books)
            for anchor_id, label, vector in zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), matrix(anchors)):
                best = Best(most)
                search(index, vector, (index.labels == label) & (index.ids != anchor_id), [best])
                found += [(anchor_id, i, s) for i, s in zip(best.ids.tolist(), best.scores.tolist())]
        return as_table(found, ("anchor_id", "positive_id", "positive_score"))
    return find


def negatives_in_block(books: list[np.ndarray], most: int):
    def find(keys, anchors, rows):
        found = []
        if anchors.num_rows and rows.num_rows:
            index = CellIndex(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), matrix(rows), books)
            for anchor_id, label, vector, positives in zip(
                    anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), matrix(anchors),
                    anchors.column("positives").to_pylist()):
                # Whole limits: 30 * positive <= 100 * negative <= 90 * positive.
                wanted = [Best(most, -(-LEAST_PERCENT * p["positive_score"] // 100), MOST_PERCENT * p["positive_score"] // 100)
                          for p in positives]
                search(index, vector, index.labels != label, wanted)
                found += [(anchor_id, p["positive_id"], p["positive_score"], i, s)
                          for p, best in zip(positives, wanted) for i, s in zip(best.ids.tolist(), best.scores.tolist())]
        return as_table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))
    return find


def as_table(rows: list[tuple], names: tuple) -> pa.Table:
    return pa.table({name: pa.array([int(r[k]) for r in rows], pa.int64()) for k, name in enumerate(names)})


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part.

    Rows without id, label or vector, or with a component that is NULL or not
    finite, are left out, and so are vectors of another length than the
    commonest. An id that is repeated counts once, with its smallest row.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 1) & finite)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("embedding") == (length["n"] if length else 0))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", F.col("row.label").cast("long").alias("label"), F.col("row.embedding").alias("vector"))


def ranked(rows: DataFrame, key: list[str], score: str, row_id: str, most: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   block_rows: int = BLOCK_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, label, embedding).

    An anchor's positives are the rows of its label with the highest scores. A
    positive's negatives are the rows of other labels with the highest scores
    among those between ``LEAST_PERCENT`` and ``MOST_PERCENT`` of its own. A
    score is the inner product of the vectors' components, each taken as the
    floor of 256 times it; scores are exact below 2 ** 53. Ties go to the
    smaller id. See ``usable`` for the rows that take part. Anchors without
    positives, and positives without negatives, give no rows.
    """
    rows = saved(usable(vectors).withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))), "vectors")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, groups = max(-(-n // block_rows), 1), max(-(-n_anchors // block_anchors), 1)
    share = min(int(2 ** 20 * SAMPLE_ROWS / max(n, 1)), 2 ** 20)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(2 ** 20)) < share).select("vec_id", "vector").limit(2 * SAMPLE_ROWS)
    points = matrix(sample.toArrow().sort_by("vec_id")).astype(float)
    cut = points.shape[1] // 2
    books = [codebook(half) if len(half) else np.zeros((1, half.shape[1])) for half in (points[:, :cut], points[:, cut:])]

    part = lambda parts, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    held = rows.select("vec_id", "label", "vector", part(blocks, 1).alias("block"), every(groups).alias("group")).groupBy("group", "block")
    anchors = rows.where("is_anchor").drop("is_anchor").withColumn("group", part(groups, 2))

    found = anchors.withColumn("block", every(blocks)).groupBy("group", "block").cogroup(held).applyInArrow(
        positives_in_block(books, positives), "anchor_id long, positive_id long, positive_score long")
    found = ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = saved(anchors.join(found, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")

    found = anchors.withColumn("block", every(blocks)).groupBy("group", "block").cogroup(held).applyInArrow(
        negatives_in_block(books, negatives),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
