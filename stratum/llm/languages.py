"""Language of a text from its words, and from parts of words that were never seen.

A known word counts by how frequent it is in each language.  An unknown word is judged by the
longest parts of it that are known: first five letters at a time, then four, down to single
letters.  The languages' chances after all words give the prediction and its score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.labelled import labelled_sample
from stratum.session import read_table

LONGEST, UNKNOWN = 5, "und"
_WORD = re.compile(r"[^\W\d_]+")
_PART = 50_000  # words of a text that are scored at once


def word_parts(word: str, size: int) -> list[str]:
    """All parts of ``size`` characters of a word; spaces mark its beginning and end if there are several characters."""
    padded = f" {word} " if size > 1 else word
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def _chances(counts: np.ndarray, smoothing: float = 0.5) -> np.ndarray:
    """Log chance of each language for every row of counts, if all languages were equally common."""
    share = np.log((counts + smoothing) / (counts.sum(axis=0) + smoothing * (len(counts) + 1)))
    return (share - np.logaddexp.reduce(share, axis=1, keepdims=True)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Log chances of ``languages`` for known words and for parts of words."""

    languages: list[str]
    words: dict[str, int]
    word_chances: np.ndarray
    parts: dict[str, int]
    part_chances: np.ndarray

    def word_score(self, word: str) -> np.ndarray:
        if (row := self.words.get(word)) is not None:
            return self.word_chances[row]
        for size in range(LONGEST, 0, -1):
            if known := [self.parts[p] for p in word_parts(word, size) if p in self.parts]:
                return self.part_chances[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def build_model(counts: dict[str, dict[str, int]]) -> LanguageModel:
    """Model from the number of uses of each word in each language."""
    languages = sorted({language for uses in counts.values() for language in uses})
    table = np.array([[uses.get(x, 0) for x in languages] for uses in counts.values()], float).reshape(len(counts), len(languages))
    parts, rows, owners, by_size = {}, [], [], []
    for owner, word in enumerate(counts):
        for size in range(1, LONGEST + 1):
            for part in word_parts(word, size):
                rows.append(parts.setdefault(part, len(parts)))
                owners.append(owner)
    part_counts = np.zeros((len(parts), len(languages)))
    np.add.at(part_counts, rows, table[owners])
    sizes, chances = np.array([len(p) for p in parts]), np.zeros((len(parts), len(languages)), np.float32)
    for size in range(1, LONGEST + 1):
        chances[sizes == size] = _chances(part_counts[sizes == size])
    return LanguageModel(languages, {w: i for i, w in enumerate(counts)}, _chances(table), parts, chances)


def fit_languages(documents: DataFrame, languages: DataFrame, per_language: int = 3_000, vocabulary: int = 50_000) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language and their ``vocabulary`` most frequent words.

    ``languages`` has ``doc_id`` and ``grade`` (the language); rows without either teach nothing.
    """
    def count(batches):
        for batch in batches:
            uses = Counter((language, word) for text, language in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
                           for word in _WORD.findall((text or "").lower()))
            if uses:
                found, words = zip(*uses)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(words), pa.array(uses.values(), pa.int64())], ["language", "word", "uses"])

    sample = labelled_sample(documents, languages, per_language).mapInArrow(count, "language string, word string, uses long")
    words = (sample.groupBy("language", "word").agg(F.sum("uses").alias("uses")).groupBy("word")
             .agg(F.sum("uses").alias("total"), F.collect_list(F.struct("language", "uses")).alias("by"))
             .orderBy(F.desc("total"), "word").limit(vocabulary))
    return build_model({r["word"]: {x["language"]: x["uses"] for x in r["by"]} for r in words.toArrow().to_pylist()})


class _Memory(dict):
    """Rows of word scores; unknown words are scored once and remembered while there is room."""

    def __init__(self, model: LanguageModel, room: int):
        super().__init__()
        self.model, self.scores = model, np.zeros((room, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        self.scores[row] = self.model.word_score(word)
        self[word] = row
        return row

    def total(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(self.model.languages))
        for begin in range(0, len(words), _PART):
            if len(self) + _PART > len(self.scores):
                self.clear()
            out += self.scores[[*map(self.__getitem__, words[begin:begin + _PART])]].sum(axis=0, dtype=float)
        return out


def identify_languages(documents: DataFrame, model: LanguageModel, room: int = 300_000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (chance of that language among the known ones) of every document.

    Texts that are null or hold no letter are ``und`` with score 0, as is every text if the
    model knows no language.  Of equally likely languages the first by name is taken.  Every
    row is returned; other columns are not read.  ``room`` bounds the words whose scores a
    task remembers.
    """
    def run(batches):
        memory = _Memory(model, max(room, 2 * _PART))
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                words = _WORD.findall((text.as_py() or "").lower())
                name, score = UNKNOWN, 0.0
                if model.languages and any(c.isalpha() for word in words for c in word):
                    total = memory.total(words)
                    name, score = model.languages[int(total.argmax())], float(np.exp(total.max() - np.logaddexp.reduce(total)))
                names.append(name)
                scores.append(min(1.0, score))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, lang_pred string, score double")


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the documents with a language."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(documents, documents.where(~held_out).select("doc_id", F.col("lang").alias("grade")))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
