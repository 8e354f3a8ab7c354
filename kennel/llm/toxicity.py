"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model adds up the weights of single terms. A factorization machine
also gives every pair of terms a weight, the product of two short vectors, so
it can learn that an insult next to a mention of a group counts for more than
both alone, also for pairs it never saw together.

Terms are a text's distinct lower-case words and the beginnings of its longer
words, so inflected forms of an insult share one. They are hashed; of the
hashed terms only those tied most clearly to the label enter the machine.
Training uses a bounded sample of labelled rows, scoring is a single pass over
all texts without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm.corpus import id_remainder, labelled_sample, read_documents, read_labels, saved

HASH_BITS = 20
STEM_LETTERS = (4, 5)
TRAINING_ROWS = 20_000
THRESHOLD = 0.7
BALANCE = 4.0
WORD = re.compile(r"[^\W\d_]+")


def hashed_terms(text: str | None) -> list[int]:
    """The distinct hashed terms of a whole text; none for a NULL or wordless one."""
    found = set(WORD.findall((text or "").lower()))
    stems = {w[:n] + "*" for w in found for n in STEM_LETTERS if len(w) > n}
    mask = (1 << HASH_BITS) - 1
    return list({zlib.crc32(t.encode("utf-8", "replace")) & mask for t in found | stems})


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of factor products).

    ``row`` maps a hashed term to its row of ``weights`` and ``factors``; terms
    that were not selected share the last row, which is zero.
    """

    row: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: list[int]) -> float:
        rows = self.row[terms] if terms else self.row[:0]
        rows = rows[rows < len(self.weights) - 1]
        v = self.factors[rows]
        pairs = 0.5 * ((v.sum(0) ** 2).sum() - (v ** 2).sum())
        z = self.bias + self.weights[rows].sum() + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def telling_terms(rows: DataFrame, most: int = 1024, least_rows: int = 4) -> list[int]:
    """The hashed terms whose share of ``rows`` (terms, toxic) differs most clearly between the labels.

    They are counted on the executors; the driver gets at most ``most``.
    """
    n0, n1 = rows.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).first()
    n0, n1 = max(n0, 1), max(n1, 1)
    both, hits = F.col("both"), F.col("hits")
    share = both / (n0 + n1)
    z = (hits / n1 - (both - hits) / n0) / F.sqrt(share * (1 - share) * (1 / n0 + 1 / n1) + 1e-9)
    found = (rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
             .agg(F.count("*").alias("both"), F.count_if("toxic").alias("hits"))
             .where(both >= least_rows).select("term", F.abs(z).alias("z")).where("z > 3"))
    return [r["term"] for r in found.orderBy(F.desc("z"), "term").limit(most).collect()]


def fit(chosen: list[int], docs: list[np.ndarray], y: np.ndarray, factors: int = 4, epochs: int = 20,
        rate: float = 0.2, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fit by minibatch AdaGrad on the logistic loss, both labels weighing half each at most.

    ``docs`` has the places in ``chosen`` of each document's terms. The rarer
    label's rows weigh up to ``BALANCE`` times as much as the others.
    """
    rng = np.random.default_rng(seed)
    k = len(chosen)
    row = np.full(1 << HASH_BITS, k, np.int32)
    row[chosen] = np.arange(k)
    base = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    bias, w = float(np.log(base / (1 - base))), np.zeros(k + 1, np.float32)
    v = rng.normal(0, 0.01, (k + 1, factors)).astype(np.float32)
    gw, gv, gb = np.full(k + 1, 1e-6), np.full(v.shape, 1e-6), 1e-6
    heavy = np.clip((1 - base) / base, 1 / BALANCE, BALANCE)
    weight = np.where(y == 1, max(heavy, 1), max(1 / heavy, 1))
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for part in np.array_split(order, max(1, len(order) // 128)):
            xb = np.zeros((len(part), k + 1), np.float32)
            for i, d in enumerate(part):
                xb[i, docs[d]] = 1
            s = xb @ v
            z = bias + xb @ w + 0.5 * ((s ** 2).sum(1) - (xb @ v ** 2).sum(1))
            err = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[part])
            err = weight[part] * err / max(len(part), 1)
            dw = xb.T @ err + decay * w
            dv = xb.T @ (err[:, None] * s) - (xb.T @ err)[:, None] * v + decay * v
            db = err.sum()
            gw += dw ** 2
            gv += dv ** 2
            gb += db ** 2
            w -= (rate * dw / np.sqrt(gw)).astype(np.float32)
            v -= (rate * 0.3 * dv / np.sqrt(gv)).astype(np.float32)
            bias -= rate * db / np.sqrt(gb)
    w[k], v[k] = 0, 0
    return FactorizationMachine(row, bias, w, v)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> FactorizationMachine:
    """Learn from the labelled rows of ``docs``. Without any, every text scores 0.5.

    Only the chosen terms of at most ``TRAINING_ROWS`` documents reach the driver.
    """
    def terms(batches):
        for b in batches:
            hashed = [hashed_terms(t) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(hashed, pa.list_(pa.int32())), b.column("y")], ["doc_id", "terms", "y"])

    rows = saved(labelled_sample(docs, labels, label, TRAINING_ROWS)
                 .mapInArrow(terms, "doc_id long, terms array<int>, y double")
                 .select("doc_id", "terms", (F.col("y") >= 0.5).alias("toxic")), "toxicity-terms")
    chosen = telling_terms(rows)
    place = {term: k for k, term in enumerate(chosen)}

    def places(batches):
        for b in batches:
            kept = [[place[t] for t in found if t in place] for found in b.column("terms").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(kept, pa.list_(pa.int16())), b.column("toxic")], ["doc_id", "places", "toxic"])

    found = (rows.mapInArrow(places, "doc_id long, places array<short>, toxic boolean")
             .limit(TRAINING_ROWS).toArrow().sort_by("doc_id"))
    x = [np.asarray(t.values, dtype=np.int64) for t in found.column("places")]
    return fit(chosen, x, found.column("toxic").to_numpy().astype(float))


def with_toxicity(docs: DataFrame, machine: FactorizationMachine, text: str = "text",
                  score: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every row; NULL and empty texts get the bias alone.

    A column that already has the score's name is replaced.
    """
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: machine.score(hashed_terms(t)), na_action=None).astype(float)

    return docs.withColumn(score, scored(F.col(text)))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a third of the labels is held out of the training."""
    docs = read_documents(spark, root, "doc_id", "text")
    labels = read_labels(spark, root, "toxic")
    machine = train(docs, labels.where(id_remainder(F.col("doc_id"), 3) != 1))
    return with_toxicity(docs, machine, score="score").select(
        "doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
