"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the folder of
tables, and returns a DataFrame; all but the last return the columns of ``documents``.
Between stages the documents are written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bounded import broadcast_if_few
from stratum.llm.decontamination import find_contamination
from stratum.llm.packing import pack, tokenized_pieces, tokenizer_path
from stratum.llm.passages import cut_shared_passages
from stratum.llm.quality import fit_quality, graded, label_grades
from stratum.llm.simhash import near_duplicates
from stratum.session import read_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poorly written than not."""
    grade = graded(fit_quality(docs, label_grades(read_table(spark, sf_dir, "labels"))))
    return docs.where(grade("text")["chance"] >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; of repeated rows, one."""
    groups = near_duplicates(spark, docs)
    kept = groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept.*")
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of more than 50 words that occurs more than once."""
    cut = cut_shared_passages(spark, docs, words=51)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("cut"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a run of ten words with a benchmark item."""
    found = find_contamination(spark, docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    found = broadcast_if_few(stored(spark, found.select("doc_id", "text_hash"), "pipeline", "contaminated"))
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their place in sequences of 4096 tokens."""
    return pack(spark, tokenized_pieces(docs, tokenizer_path(), 4096), "length", 4096)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf_dir), "pipeline", name)
    return STAGES[-1][1](spark, docs, sf_dir)
