"""Toxic spans and document scores from a linear-chain conditional random field.

Labels are given for documents, so words are labelled first: in documents marked toxic, a
word counts as toxic if it, or one of its beginnings, is found far more often in toxic than
in clean documents, and in enough different surroundings.  The field learns from those words, with weights for hashed words and
beginnings and for the step from one word's state to the next.  Forward and backward passes
give each word's probability of being toxic; the offending words are reported with their
place, and their number and strength, calibrated on the labels, give a document's score.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.labelled import labelled_sample
from stratum.session import read_table

BUCKETS, BEGINNINGS = 1 << 20, (3, 4, 5, 6)
_WORD = re.compile(r"\w+")
_PART, _OVERLAP = 256, 64  # a word's influence fades long before the overlap ends


def word_features(word: str) -> list[int]:
    """Hashed word and beginnings; a beginning longer than the word repeats the word's own slot."""
    whole = zlib.crc32(f"={word}".encode()) % BUCKETS
    return [whole, *(zlib.crc32(word[:n].encode()) % BUCKETS if len(word) >= n else whole for n in BEGINNINGS)]


def _passes(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of state 1 for each word from the words up to it, and from the words after it.

    Both are passed along over overlapping parts that are handled side by side.
    """
    count = -(-len(scores) // _PART)
    pad = (_OVERLAP, count * _PART - len(scores) + _OVERLAP)
    part = lambda x, fill: np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(
        np.pad(x, pad, constant_values=fill), _PART + 2 * _OVERLAP)[::_PART].T)
    own, start = part(np.exp(np.clip(scores, -30, 30)), 1.0), part(first, True)
    ahead, behind = np.empty_like(own), np.ones_like(own)
    odds = np.ones(count)
    for i in range(len(own)):
        odds = own[i] * np.where(start[i], 1.0, (steps[0, 1] + odds * steps[1, 1]) / (steps[0, 0] + odds * steps[1, 0]))
        ahead[i] = odds
    for i in range(len(own) - 2, -1, -1):
        later = own[i + 1] * behind[i + 1]
        behind[i] = np.where(start[i + 1], 1.0, (steps[1, 0] + steps[1, 1] * later) / (steps[0, 0] + steps[0, 1] * later))
    ahead, behind = (x[_OVERLAP:_OVERLAP + _PART].T.ravel()[:len(scores)] for x in (ahead, behind))
    return ahead, behind


def marginals(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability of state 1 for each word of concatenated texts; ``first`` marks the first word of each text.

    ``steps[a, b]`` is the factor for state b after state a.
    """
    if not len(scores):
        return np.zeros(0)
    ahead, behind = _passes(scores, first, steps)
    return ahead * behind / (1 + ahead * behind)


def expectations(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`marginals`, and the expected number of steps from each state to each state within texts."""
    ahead, behind = _passes(scores, first, steps)
    inside = ~first[1:]
    before, after = ahead[:-1][inside], (np.exp(np.clip(scores, -30, 30)) * behind)[1:][inside]
    share = 1 / (steps[0, 0] + steps[0, 1] * after + before * (steps[1, 0] + steps[1, 1] * after))
    moves = steps * np.array([[share.sum(), after @ share], [before @ share, (before * after) @ share]])
    ahead *= behind
    return ahead / (1 + ahead), moves


@dataclass(frozen=True)
class ToxicModel:
    weights: np.ndarray
    bias: float
    steps: np.ndarray
    calibration: np.ndarray

    def word_score(self, word: str) -> float:
        return self.bias + float(self.weights[word_features(word)].sum())

    def document_scores(self, chances: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
        """Score of each text from its words' probabilities: the strongest word and the expected number of toxic ones."""
        return 0.5 * (1 + np.tanh(0.5 * (_summary(chances, owner, count) @ self.calibration)))


def _summary(chances: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    strongest = np.zeros(count)
    np.maximum.at(strongest, owner, chances)
    return np.c_[np.ones(count), strongest, np.log1p(np.bincount(owner, weights=chances * (chances > 0.05), minlength=count))]


def _logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 0.5 * (1 + np.tanh(0.5 * (rows @ weights)))
        slope = rows.T @ (rows * (chance * (1 - chance))[:, None]) + ridge * np.eye(rows.shape[1])
        weights = weights + np.linalg.solve(slope, rows.T @ (labels - chance) - ridge * weights)
    return weights


def fit_toxicity(texts: list[str], labels: np.ndarray, rounds: int = 40, support: float = 1 / 150, ratio: float = 20.0) -> ToxicModel:
    """Fit on labelled texts; a telling feature has uses for a share ``support`` of the toxic texts, four at least.

     Without texts of both labels every score is the share of toxic ones."""
    if len(set(labels.tolist())) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99)
        return ToxicModel(np.zeros(BUCKETS), -10.0, np.ones((2, 2)), np.array([np.log(share / (1 - share)), 0.0, 0.0]))
    number: dict[str, int] = {}
    words = [np.array([number.setdefault(w, len(number)) for w in _WORD.findall(t.lower())], np.int64) for t in texts]
    features = np.array([word_features(w) for w in number]).reshape(-1, 1 + len(BEGINNINGS))
    flat, owner = np.concatenate(words), np.repeat(np.arange(len(words)), [len(w) for w in words])
    first = np.r_[True, owner[1:] != owner[:-1]]
    # A feature counts once for each pair of neighbouring words, so copies of a text teach no more than the text.
    around = (np.r_[0, flat[:-1]] * 0x9E3779B1 + np.r_[flat[1:], 0] * 0x85EBCA77) & ((1 << 43) - 1)
    seen = np.zeros((2, BUCKETS))
    for label in (0, 1):
        own = labels[owner] == label
        for column in features.T:
            seen[label] += np.bincount(np.unique(column[flat[own]] << 43 | around[own]) >> 43, minlength=BUCKETS)
    odds = ((seen[1] + 0.5) / seen[1].sum()) / ((seen[0] + 0.5) / seen[0].sum())
    toxic_word = ((odds >= ratio) & (seen[1] >= max(4, support * labels.sum())))[features].any(axis=1)
    truth = (toxic_word[flat] & (labels[owner] == 1)).astype(float)
    weights, bias, steps = np.zeros(BUCKETS), np.log((truth.sum() + 1) / len(truth)), np.ones((2, 2))
    follows = ~first[1:]
    pairs = np.array([[((truth[:-1] == a) & (truth[1:] == b) & follows).sum() for b in (0, 1)] for a in (0, 1)]) + 1.0
    squares = np.full(BUCKETS, 1e-8)
    for _ in range(rounds):
        chance, moves = expectations((weights[features].sum(axis=1) + bias)[flat], first, steps)
        miss = np.bincount(flat, weights=truth - chance, minlength=len(features))
        gradient = np.bincount(features.ravel(), weights=np.repeat(miss, features.shape[1]), minlength=BUCKETS) - 0.01 * weights
        squares += gradient ** 2
        weights += 0.5 * gradient / np.sqrt(squares)
        steps = np.clip(steps * (pairs / (moves + 1.0)) ** 0.2, 0.02, 50.0)
        steps = steps / steps[0, 0]
    chance = marginals((weights[features].sum(axis=1) + bias)[flat], first, steps)
    return ToxicModel(weights.astype(np.float32), float(bias), steps, _logistic(_summary(chance, owner, len(texts)), labels))


def find_toxicity(documents: DataFrame, model: ToxicModel, room: int = 400_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` (start and length, in characters, of words more likely toxic than not).

    Null and empty texts have no words and the score of such a text; every row is returned;
    other columns are not read.  ``room`` bounds the words whose scores a task remembers.
    """

    def run(batches):
        class Scores(dict):
            def __missing__(self, word):
                score = model.word_score(word)
                if len(self) < room:
                    self[word] = score
                return score

        known = Scores()
        for whole in batches:
            for begin in range(0, whole.num_rows, 2000):
                batch = whole.slice(begin, 2000)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                scores = [np.array([*map(known.__getitem__, _WORD.findall(t.lower()))], float) for t in texts]
                owner = np.repeat(np.arange(len(texts)), [len(s) for s in scores])
                chances = marginals(np.concatenate(scores), np.r_[True, owner[1:] != owner[:-1]][:len(owner)], model.steps)
                spans = [[] for _ in texts]
                for row in np.unique(owner[chances >= 0.5]).tolist():
                    found = chances[owner == row] >= 0.5
                    places = [m.span() for m in _WORD.finditer(texts[row].lower())]
                    spans[row] = [{"start": places[i][0], "length": places[i][1] - places[i][0]} for i in np.flatnonzero(found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.document_scores(chances, owner, len(texts))),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))], ["doc_id", "score", "spans"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double, spans array<struct<start: bigint, length: bigint>>")


def held_out(key: str = "doc_id"):
    """Whether a document belongs to the fifth that no label is learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str, per_label: int = 3_000) -> DataFrame:
    """The toxicity score of every document, from a model fitted on at most ``per_label`` labelled documents of each kind."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    sample = labelled_sample(documents, labels.where(~held_out()).select("doc_id", F.col("toxic").alias("grade")), per_label)
    sample = sample.select("text", "grade").toArrow()
    model = fit_toxicity([t or "" for t in sample["text"].to_pylist()], sample["grade"].to_numpy().astype(np.int64))
    found = find_toxicity(documents, model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
