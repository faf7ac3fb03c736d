"""Ordinal quality classifier over hashed text.

Ratings are grades from 0 upwards.  One set of weights over hashed features places a text on
a line, and ordered thresholds cut the line into grades (a cumulative-link regression), so
neighbouring grades share what they teach.  The model gives the expected grade and, for
selection, the probability of at least a given grade.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.labelled import labelled_sample
from stratum.session import read_table

HASHED, STEPS = 2048, 16
FEATURES = HASHED + 3 * STEPS
_SLOT = ((np.arange(65536, dtype=np.uint32) * np.uint32(2654435761)) >> np.uint32(21)).astype(np.int64)


def text_features(text: str | None) -> np.ndarray:
    """Hashed frequencies of neighbouring bytes, and where the text lies on three scales of repetition and length."""
    out = np.zeros(FEATURES, np.float32)
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.int64)
    if len(data) > 1:
        counts = np.bincount(_SLOT[data[:-1] << 8 | data[1:]], minlength=HASHED)
        out[:HASHED] = np.sqrt(counts / (len(data) - 1))
    words = (text or "").split()
    count = max(1, len(words))
    scales = (len(set(words)) / count, sum(map(eq, words, words[1:])) / count, np.log2(count) / STEPS)
    for i, share in enumerate(scales):
        out[HASHED + i * STEPS + min(STEPS - 1, int(share * STEPS))] = 0.5
    return out


def _sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > g) = sigmoid(weights . features - thresholds[g]), thresholds ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each row."""
        return _sigmoid((features @ self.weights.astype(features.dtype))[:, None] - self.thresholds)


def fit_ordinal(features: np.ndarray, grades: np.ndarray, steps: int = 600, rate: float = 0.05, ridge: float = 1e-5) -> OrdinalModel:
    """Fit by Adam on the mean log-likelihood, every grade weighing the same.

    Gaps between thresholds are exponentials, which keeps them in order.
    """
    top = int(grades.max(initial=0))
    if top == 0 or len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(features.shape[1]), np.full(max(1, top), -10.0))
    share = np.bincount(grades, minlength=top + 1).astype(float)
    weight = 1 / share[grades]
    weight /= weight.sum()
    state = np.zeros(features.shape[1] + top)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, first, gaps = state[:-top], state[-top], np.exp(state[len(state) - top + 1:])
        cuts = first + np.r_[0, np.cumsum(gaps)]
        line = features @ weights.astype(np.float32)
        tail = np.c_[np.ones(len(grades)), _sigmoid(line[:, None].astype(float) - cuts), np.zeros(len(grades))]
        chance = np.maximum(np.take_along_axis(tail, grades[:, None], 1) - np.take_along_axis(tail, grades[:, None] + 1, 1), 1e-12)[:, 0]
        slope = tail * (1 - tail)
        upper, lower = (np.take_along_axis(slope, grades[:, None] + i, 1)[:, 0] / chance * weight for i in (1, 0))
        by_cut = np.bincount(grades, weights=upper, minlength=top + 1)[:top] - np.bincount(grades, weights=lower, minlength=top + 1)[1:]
        below = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.r_[(upper - lower).astype(np.float32) @ features + ridge * weights, -below[0], -below[1:] * gaps]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        state = state - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-10)
    return OrdinalModel(state[:-top], state[-top] + np.r_[0, np.cumsum(np.exp(state[len(state) - top + 1:]))])


def fit_quality(documents: DataFrame, ratings: DataFrame, per_grade: int = 2_500) -> OrdinalModel:
    """Fit on at most ``per_grade`` documents of each grade; ``ratings`` has ``doc_id`` and ``grade`` (0, 1, ...).

    Without at least two grades the model accepts everything.
    """
    def features(batches):
        for batch in batches:
            rows = [text_features(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(2).cast(pa.int32())], ["features", "grade"])

    sample = labelled_sample(documents, ratings, per_grade).mapInArrow(features, "features binary, grade int").toArrow()
    rows = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit_ordinal(rows, sample["grade"].to_numpy())


def graded(model: OrdinalModel, least: int = 1):
    """A column function from a text to ``expected`` (mean grade) and ``chance`` (of at least grade ``least``)."""

    @F.pandas_udf("expected double, chance double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        parts = [model.tails(np.array([text_features(t) for t in texts[i:i + 1000]]).reshape(-1, FEATURES))
                 for i in range(0, len(texts), 1000)]
        tails = np.concatenate([np.zeros((0, len(model.thresholds))), *parts])
        return pd.DataFrame({"expected": tails.sum(axis=1), "chance": tails[:, least - 1]})

    return grade


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings from two yes-or-no labels: 0 poor, 1 well written but toxic, 2 well written and clean."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).cast("int").alias("grade"))


def grade_documents(documents: DataFrame, ratings: DataFrame, least: int = 1) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``chance`` of at least grade ``least`` and ``accepted`` (chance of a half or more).

    Null and empty texts are graded like any text; every row is returned; other columns are
    not read.
    """
    grade = graded(fit_quality(documents, ratings), least)
    rows = documents.select("doc_id", grade("text").alias("_grade"))
    return rows.select("doc_id", F.col("_grade.expected").alias("expected_grade"), F.col("_grade.chance").alias("chance"),
                       (F.col("_grade.chance") >= 0.5).alias("accepted"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document and whether it is good enough to train on."""
    return grade_documents(read_table(spark, tables_dir, "documents"), label_grades(read_table(spark, tables_dir, "labels")))
