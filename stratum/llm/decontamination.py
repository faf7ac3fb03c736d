"""Benchmark decontamination by winnowing.

A shared span is any run of ``span`` words of a benchmark item (the whole item, if it is
shorter).  Every such run is represented by the smallest of its ``gram``-word hashes, so a
document run can only equal an item run if both keep the same fingerprint.  Fingerprints of
documents and benchmark are joined, each hit is extended to its whole run and compared word
for word, and overlapping runs add up to the hit words of a document.  No shared run is
missed, and none is reported that is not there.

The benchmark side is broadcast in blocks of at most ``block_windows`` runs, so its size in
memory is bounded however large the benchmark grows; documents are never shuffled, only
their verified hits are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.words import words
from stratum.session import read_table, stored


def _runs(df: DataFrame, span: int, gram: int, short: list[int]) -> DataFrame:
    """Replace ``_words`` rows by one row for each run: ``_first`` word (from 0), ``_length`` and fingerprint ``_mark``.

    A mark is null where a run would pass the end; a text without words keeps a row, too.
    The outer explode takes the array as it is; the plain one first tests its size, which
    computes it twice.
    """
    df = df.withColumn("_n", F.size("_words")).withColumn("_hash", F.transform("_words", lambda w: F.xxhash64(w)))
    df = df.select("*", F.posexplode_outer("_hash").alias("_first", "_own")).drop("_own")

    def hashed(shift: int, length: int):
        return F.xxhash64(*[F.get("_hash", F.col("_first") + (shift + i)) for i in range(length)])

    marks = [(span, F.least(*[hashed(shift, gram) for shift in range(span - gram + 1)]))]
    marks += [(length, hashed(0, length)) for length in short]
    return df.select("*", F.inline(F.array(*[
        F.struct(F.lit(length).alias("_length"), F.when(F.col("_first") + length <= F.col("_n"), mark).alias("_mark"))
        for length, mark in marks])))


def _run_text():
    return F.array_join(F.slice("_words", F.col("_first") + 1, F.col("_length")), " ")


def benchmark_windows(benchmark: DataFrame, span: int = 10, gram: int = 8) -> DataFrame:
    """Distinct runs of the items: fingerprint, length, words and the items (as sorted text ids) that hold them."""
    items = benchmark.select(F.col("item_id").cast("string").alias("_item"), words(F.col("text")).alias("_words"))
    runs = _runs(items, span, gram, list(range(1, span)))
    whole = runs.where(F.col("_mark").isNotNull() & (F.col("_length") == F.least(F.col("_n"), F.lit(span))))
    return (whole.groupBy(F.col("_mark").alias("mark"), F.col("_length").alias("length"), _run_text().alias("run"))
            .agg(F.sort_array(F.collect_set("_item")).alias("items")))


def find_contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, span: int = 10,
                       gram: int = 8, block_windows: int = 500_000) -> DataFrame:
    """Per document, the words covered by runs that it shares with benchmark items.

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text), ``n_words``, ``n_hit``, ``items`` (sorted text ids) and ``windows``
    (first word and length of every shared run, in order).  A null or empty text has no
    words and no hits; rows that repeat both id and text count once; an empty benchmark hits
    nothing; items without words or id are ignored or listed without id.  Other columns are
    not read.
    """
    windows = stored(spark, benchmark_windows(benchmark, span, gram), "decontamination", "windows")
    sizes = {row["length"]: row["count"] for row in windows.groupBy("length").count().collect()}
    short = sorted(length for length in sizes if length < span)
    blocks = max(1, -(-sum(sizes.values()) // block_windows))

    docs = documents.select("doc_id", F.xxhash64("text").alias("_text"), words(F.col("text")).alias("_words"))
    runs = _runs(docs, span, gram, short)
    # Kept without a hit, so that every document has a row.
    lead = (F.coalesce("_first", F.lit(0)) == 0) & (F.col("_length") == span)

    def hits(block: int) -> DataFrame:
        own = windows.where(F.pmod("mark", F.lit(blocks)) == block) if blocks > 1 else windows
        marks = own.select(F.col("mark").alias("_mark"), F.lit(True).alias("_known")).distinct()
        found = (runs.join(F.broadcast(marks), "_mark", "left")
                 .where(lead | F.col("_known"))
                 .withColumn("_run", _run_text()))
        own = own.select(F.col("run").alias("_run"), F.col("length").alias("_length"), "items")
        return found.join(F.broadcast(own), ["_run", "_length"], "left").select(
            "doc_id", "_text", "_n", "items",
            F.when(F.col("items").isNotNull(), F.struct(F.col("_first").alias("first"), F.col("_length").alias("length")))
            .alias("_window"))

    found = reduce(DataFrame.unionByName, [hits(block) for block in range(blocks)])
    grouped = found.groupBy("doc_id", "_text").agg(
        F.max("_n").cast("long").alias("n_words"), F.sort_array(F.collect_set("_window")).alias("windows"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("end"))
    covered = F.aggregate("windows", start, lambda seen, w: F.struct(
        (seen["hit"] + F.greatest(w["first"] + w["length"] - F.greatest(w["first"], seen["end"]), F.lit(0))).alias("hit"),
        F.greatest(seen["end"], w["first"] + w["length"]).alias("end")), lambda seen: seen["hit"])
    return grouped.select("doc_id", F.col("_text").alias("text_hash"), "n_words", covered.alias("n_hit"), "items", "windows")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words found in benchmark items, and a digest of those items' ids."""
    found = find_contamination(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
