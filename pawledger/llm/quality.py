"""Text quality grades from an ordinal cumulative-link regression on hashed text.

Ratings have an order but no distances. The model has one weight vector over
hashed text features, shared by all grades, and one threshold between each two
neighbouring grades: P(grade <= k) is a logistic function of threshold k minus
the text's value. It gives an expected grade and a tail probability, that of
reaching the best grade, by which texts are selected.

Features are the square roots of the shares of hashed 3-byte sequences, and how
many words repeat the word before them or occur earlier in the text. Whole texts
are read. The model is fitted on at most ``SAMPLE_DOCS`` rated documents of each
grade, chosen by a hash of the id; scoring shuffles nothing.

NULL and empty texts have no feature and score by the thresholds alone. NULL
ratings are ignored. With a single grade every text has it; without ratings all
grades are 0 and every text is kept. Only the named columns are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pawledger.llm.batches import labelled_sample, utf8_values

SAMPLE_DOCS = 3_000
BUCKETS = 4_096
STEPS = 300


def text_features(text: bytes) -> np.ndarray:
    """Hashed features of a UTF-8 text."""
    x = np.zeros(BUCKETS + 2, np.float32)
    if len(text) > 2:
        b = np.frombuffer(text, np.uint8).astype(np.uint32)
        key = (b[:-2] * np.uint32(65_599) + b[1:-1]) * np.uint32(65_599) + b[2:]
        key = (key * np.uint32(0x9E3779B1)) >> np.uint32(20)
        x[:BUCKETS] = np.sqrt(np.bincount(key, minlength=BUCKETS) / len(key))
    found = text.split()
    if len(found) > 1:
        x[BUCKETS] = sum(map(eq, found, found[1:])) / len(found)
        x[BUCKETS + 1] = 1 - len(set(found)) / len(found)
    return x


@dataclass
class GradeModel:
    """Shared feature weights and ascending thresholds between the ``grades``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """P(grade) for every row of features."""
        below = 1 / (1 + np.exp(-np.clip(self.thresholds[None, :] - (x @ self.weights)[:, None], -30, 30)))
        return np.diff(np.concatenate([np.zeros((len(x), 1)), below, np.ones((len(x), 1))], axis=1), axis=1)


def fit_grades(x: np.ndarray, ratings: np.ndarray, steps: int = STEPS, ridge: float = 1e-4) -> GradeModel:
    """Maximum likelihood by Adam steps; thresholds stay in order as cumulated positive gaps."""
    grades, y = np.unique(ratings, return_inverse=True)
    cuts = len(grades) - 1
    model = GradeModel(grades.astype(float), np.zeros(x.shape[1]), np.zeros(max(0, cuts)))
    if cuts < 1:
        return model
    weight = (1 / np.bincount(y))[y] / len(grades)
    share = np.cumsum(np.ones(len(grades)) / len(grades))[:-1]
    start = np.log(share / (1 - share))
    free = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    first, second = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        w, base, gaps = free[:x.shape[1]], free[x.shape[1]], np.exp(free[x.shape[1] + 1:])
        cut = base + np.concatenate([[0], np.cumsum(gaps)])
        value = x @ w.astype(x.dtype)  # one type, so that the features are not copied in every step
        edges = np.concatenate([[-40], cut, [40]])
        high, low = (1 / (1 + np.exp(-np.clip(edges[y + side] - value, -40, 40))) for side in (1, 0))
        p = np.maximum(high - low, 1e-9)
        by_high, by_low = weight * high * (1 - high) / p, weight * low * (1 - low) / p
        by_cut = -(np.bincount(y, by_high, len(grades))[:-1] - np.bincount(y, by_low, len(grades))[1:])
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([x.T @ (by_high - by_low).astype(x.dtype) + ridge * w, later[:1], later[1:] * gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        free = free - 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    gaps = np.exp(free[x.shape[1] + 1:])
    model.weights, model.thresholds = free[:x.shape[1]], free[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])
    return model


def train_grades(docs: DataFrame, ratings: DataFrame, sample_docs: int = SAMPLE_DOCS) -> GradeModel | None:
    """Fit on documents rated in ``ratings`` (doc_id, grade); None without ratings."""
    rows = labelled_sample(docs, ratings, "grade", sample_docs)
    if not rows:
        return None
    return fit_grades(np.array([text_features(text.encode()) for text, _ in rows]), np.array([grade for _, grade in rows]))


def grade_documents(docs: DataFrame, model: GradeModel | None, least_tail: float = 0.5) -> DataFrame:
    """doc_id, expected_grade, tail_probability and kept (the tail reaches ``least_tail``) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches):
        model = shared.value
        for batch in batches:
            for low in range(0, batch.num_rows, 1_000):
                part = batch.slice(low, 1_000)
                if model is None:
                    expected, tail = np.zeros(part.num_rows), np.ones(part.num_rows)
                else:
                    p = model.probabilities(np.array([text_features(t) for t in utf8_values(part.column("text"))]))
                    expected, tail = p @ model.grades, p[:, -1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(expected), pa.array(tail), pa.array(tail >= least_tail)],
                    ["doc_id", "expected_grade", "tail_probability", "kept"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(grade, "doc_id long, expected_grade double, tail_probability double, kept boolean"))
