"""Score texts for quality by learning from good examples and unlabelled text.

Good pages are easy to point out; a fair sample of bad ones is not. The
classifier therefore learns from trusted positives and unlabelled documents
only. The unlabelled ones are a mixture of both classes, so the loss they
cause as negatives is corrected by the share of positives among them (the
class prior), and kept from falling below zero, which is what lets a flexible
model overfit such data.

The prior is estimated first: where positives score highest, hardly any
negatives are left, so there the unlabelled density is the prior times the
positive density.

The inputs are shape features of the whole text, such as shares of symbols,
capitals and repeated words. Training uses bounded samples; scoring is one
pass over all texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm.corpus import (bounded_sample, id_remainder, labelled_sample, read_documents,
                               read_labels)

TRAINING_ROWS = 15_000
THRESHOLD = 0.3
BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                b" \t\r\n", b".,;:'\"()-", b"!?", b"#*$%&|<>", b"{}[]=+/\\_~^@`")


def byte_class_table() -> np.ndarray:
    """Each byte's class; bytes of letters beyond ASCII are the last."""
    table = np.full(256, len(BYTE_CLASSES))
    for k, members in enumerate(BYTE_CLASSES):
        table[list(members)] = k
    return table


CLASS_OF_BYTE = byte_class_table()


def shape_features(text: str | None) -> list[float]:
    """Shares that describe a whole text's shape; a NULL text counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    classes = np.bincount(CLASS_OF_BYTE, weights=counts, minlength=len(BYTE_CLASSES) + 1)
    found = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n = max(len(found), 1)
    follows = sum(a == b for a, b in zip(found, found[1:]))
    return [*(classes / max(len(raw), 1)), np.log1p(len(found)), len(raw) / n / 10,
            len(set(found)) / n, follows / n, 1 - len(set(lines)) / max(len(lines), 1)]


@dataclass
class Network:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float

    def score(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ self.w1 + self.b1)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.w2 + self.b2, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, hidden: int = 12,
        steps: int = 3000, rate: float = 0.01, seed: int = 3) -> Network:
    """Minimise the non-negative risk for ``prior``, or tell the two samples apart if it is None."""
    rng = np.random.default_rng(seed)
    both = np.vstack([positive, unlabelled])
    net = Network(both.mean(0), both.std(0) + 1e-3, rng.normal(0, 0.3, (both.shape[1], hidden)),
                  np.zeros(hidden), np.zeros(hidden), 0.0)
    params = [net.w1, net.b1, net.w2, np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    clipped = [np.clip((s - net.mean) / net.scale, -8, 8) for s in (positive, unlabelled)]
    for step in range(1, steps + 1):
        xp, xu = (s[rng.integers(0, len(s), 256)] for s in clipped)
        x = np.vstack([xp, xu])
        h = np.tanh(x @ params[0] + params[1])
        p = 1 / (1 + np.exp(-np.clip(h @ params[2] + params[3], -30, 30)))
        pp, pu = p[:256], p[256:]
        if prior is None:
            dz = np.concatenate([pp - 1, pu])
        else:
            # Logistic losses: of positives as positives, of both samples as negatives.
            negative_risk = -np.log(1 - pu + 1e-9).mean() + prior * np.log(1 - pp + 1e-9).mean()
            if negative_risk >= 0:
                dz = np.concatenate([prior * (pp - 1) - prior * pp, pu])
            else:
                dz = np.concatenate([prior * pp, -pu])
        dz = dz / 256
        dh = np.outer(dz, params[2]) * (1 - h ** 2)
        grads = [x.T @ dh + 1e-4 * params[0], dh.sum(0), h.T @ dz + 1e-4 * params[2], dz.sum(keepdims=True)]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            params[i] = params[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return Network(net.mean, net.scale, params[0], params[1], params[2], float(params[3][0]))


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled rows."""
    apart = fit(positive, unlabelled, None, steps=1000)
    p, u = apart.score(positive), apart.score(unlabelled)
    shares = [(u >= t).mean() / (p >= t).mean() for t in np.quantile(p, [0.1, 0.2, 0.3, 0.4, 0.5])]
    return float(np.clip(min(shares), 0.05, 0.98))


def sampled_features(texts: DataFrame) -> np.ndarray:
    """The features of a bounded sample's texts, one row each."""
    def features(batches):
        for b in batches:
            rows = [shape_features(t) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "x"])

    found = (texts.select("doc_id", "text").mapInArrow(features, "doc_id long, x array<double>")
             .limit(TRAINING_ROWS).toArrow().sort_by("doc_id"))
    width = len(shape_features(""))
    return np.array(found.column("x").to_pylist(), dtype=float).reshape(-1, width)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Network | None:
    """Learn from documents labelled 1 and unlabelled ones, at most ``TRAINING_ROWS`` of each.

    Labels of 0 are not used. Returns None if there is no positive document.
    """
    good = labelled_sample(docs, labels.where(F.col(label) == 1), label, TRAINING_ROWS)
    positive = sampled_features(good)
    if not len(positive):
        return None
    unlabelled = sampled_features(bounded_sample(docs, TRAINING_ROWS))
    return fit(positive, unlabelled, class_prior(positive, unlabelled))


def with_quality(docs: DataFrame, network: Network | None, text: str = "text",
                 score: str = "quality") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every row, NULL and empty texts included.

    Without a trained network every row scores 0.5. A column that already has
    the score's name is replaced.
    """
    if network is None:
        return docs.withColumn(score, F.lit(0.5))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(network.score(np.array([shape_features(t) for t in texts])))

    return docs.withColumn(score, scored(F.col(text)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; a fifth of the labels is held out of the training."""
    docs = read_documents(spark, root, "doc_id", "text")
    labels = read_labels(spark, root, "quality")
    network = train(docs, labels.where(id_remainder(F.col("doc_id"), 5) != 0))
    return with_quality(docs, network, score="score").select(
        "doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
