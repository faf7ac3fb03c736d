"""Passages that documents share, measured in words, and their removal.

Each word becomes a code of fixed size, so a passage of so many words is a string of so many
bytes, however long its words are, and the search for repeated strings finds it.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bounded import broadcast_if_few
from stratum.llm.repeats import remove_repeats, repeated_strings
from stratum.session import read_table

CODE, _WORD = 5, re.compile(rb"[^\x20\x09-\x0D]+")


def _encode(room: int = 250_000):
    """Texts as codes of their words; ``room`` bounds the words whose codes a task remembers."""

    def run(batches):
        class Codes(dict):
            def __missing__(self, word):
                code = xxhash.xxh3_64_digest(word)[:CODE]
                if len(self) < room:
                    self[word] = code
                return code

        codes = Codes()
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                coded = [b"".join(map(codes.__getitem__, (t.as_py() or b"").split())) for t in batch.column(2)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(coded, pa.binary()), *batch.columns[3:]], batch.schema.names)

    return run


def _cut(batches):
    """Remove the passages of each text, with the white space after them."""
    for whole in batches:
        for begin in range(0, whole.num_rows, 1000):
            batch = whole.slice(begin, 1000)
            texts = []
            for text, passages in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if passages:
                    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
                    edges = [0, *(starts[at] for p in passages for at in (p["start"], p["start"] + p["length"])), len(text)]
                    text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                texts.append(None if text is None else text.decode())
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(1).is_valid(), batch.column(2)], ["text", "cut", "row"])


def shared_passages(spark: SparkSession, documents: DataFrame, words: int = 51) -> DataFrame:
    """Where documents hold passages of ``words`` words or more that occur more than once.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text) and ``passages`` (first word,
    from 0, and number of words of each, in order), only for documents that hold any.  Copies
    may overlap and may lie in one text; those that touch are one passage.  Words lie between
    spaces, tabs and line breaks, and case counts; repeated rows are copies of each other.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("_text"), F.col("text").cast("binary").alias("text"))
    runs = repeated_strings(spark, texts.where(F.length("text") >= 2 * words - 1), words * CODE, encode=_encode())
    # A neighbouring word's code may agree in part, so only whole codes count.
    whole = F.transform("runs", lambda r: F.struct(F.ceil(r["start"] / CODE).alias("start"), F.floor((r["start"] + r["length"]) / CODE).alias("end")))
    return runs.select("doc_id", F.col("_text").alias("text_hash"), F.transform(whole, lambda r: F.struct(
        r["start"].alias("start"), (r["end"] - r["start"]).alias("length"))).alias("passages"))


def cut_shared_passages(spark: SparkSession, documents: DataFrame, words: int = 51) -> DataFrame:
    """Documents without the passages of ``words`` words or more that occur more than once.

    Returns the columns of ``documents`` and the boolean ``cut``, which replaces a column of
    that name.  All copies go, the first one too, each with the white space after it; see
    ``shared_passages`` for what counts.  Other texts stay as they are, null ones too.
    """
    found = broadcast_if_few(shared_passages(spark, documents, words), weight="size(passages)")
    whole = documents.select("doc_id", F.xxhash64("text").alias("_text"), F.col("text").cast("binary").alias("text"), F.struct(*(
        F.col(c) for c in documents.columns if c != "text")).alias("row"))
    joined = whole.join(found, whole["doc_id"].eqNullSafe(found["doc_id"]) & (whole["_text"] == found["text_hash"]), "left").select("text", "passages", "row")
    cut = joined.mapInArrow(_cut, f"text string, cut boolean, row {joined.schema['row'].dataType.simpleString()}")
    return cut.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "cut"), "cut")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much of it occurs elsewhere, and a digest of what is left.

    Bytes are removed by strings of 400 bytes.  Passages of more than 50 words are often
    shorter; ``n_shared_words`` counts the words in those that occur more than once.
    """
    documents = read_table(spark, tables_dir, "documents")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["length"])
    cut = remove_repeats(spark, documents).select(
        "doc_id", "text_hash", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    found = broadcast_if_few(shared_passages(spark, documents))
    words = F.aggregate("passages", F.lit(0).cast("long"), lambda total, passage: total + passage["length"])
    return cut.join(found, cut["doc_id"].eqNullSafe(found["doc_id"]) & (cut["text_hash"] == found["text_hash"]), "left").select(
        cut["doc_id"], "n_bytes", "n_removed", "n_spans", "kept_sha256", F.coalesce(words, F.lit(0).cast("long")).alias("n_shared_words"))
