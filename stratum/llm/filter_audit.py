"""What each quality filter removes, alone and beside the others, in every order of applying them.

The documents that a set of filters removes together depend only on the set, not on its
order.  So one pass counts documents by the exact filters they fail, and from those few counts
follow the removals of all coalitions of filters.  What a filter removes at a step is the
difference between two coalitions.  Its fair share of all removals, the Shapley value, is the
difference between two values of the Hart-Mas-Colell potential, which is computed from the
empty coalition upwards.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import read_table, stored

_WORD_GAP = r"[\x20\x09-\x0D]+"


def _potentials(removed: Column, filters: int) -> Column:
    """The potential of every coalition times the factorial of its size, which is a whole number.

    ``removed`` gives the documents removed by each coalition, numbered by its filters' bits.
    The potential is the mean, over the filters of a coalition, of the potential without that
    filter, plus the removals of the coalition divided by its size.
    """
    def add(known: Column, coalition: Column) -> Column:
        without = [F.when(coalition.bitwiseAND(1 << i) > 0, F.get(known, coalition - (1 << i))).otherwise(F.lit(0).cast("long"))
                   for i in range(filters)]
        own = F.factorial(F.bit_count(coalition) - 1) * F.get(removed, coalition)
        return F.concat(known, F.array(reduce(Column.__add__, without, own)))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), add)


def audit_filters(judged: DataFrame, filters: list[str], losses: list[str]) -> DataFrame:
    """Removals of every filter at every step of every order of the filters, for each ``part`` of the documents.

    ``judged`` has one row per document: ``part``, a boolean column for each filter (true if
    the document fails it) and one for each kind of loss to count.  Null counts as false; rows
    with a null ``part`` form a part of their own; repeated rows count each time.  Returns
    ``part``, ``filter_order`` (names, joined), ``step`` (from 1), ``filter`` and counts:
    ``kept`` after the step, ``removed`` in it, ``redundant`` (fail the filter, but were removed
    before), ``unique_fails`` (fail no other filter), ``<loss>_lost`` for each loss, and
    ``shapley`` (the filter's removals summed over all orders).  No rows without documents.
    The orders multiply fast: at most seven filters.
    """
    count = len(filters)
    if not 1 <= count <= 7:
        raise ValueError("between one and seven filters can be audited")
    everything = (1 << count) - 1
    fails = reduce(Column.bitwiseOR, [F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)])
    narrow = judged.select(F.col("part"), fails.alias("fails"), *(F.col(x).alias(f"loss{i}") for i, x in enumerate(losses)))
    kinds = narrow.groupBy("part", "fails").agg(F.count("*").alias("n"), *(F.count_if(f"loss{i}").alias(f"loss{i}") for i in range(len(losses))))

    # At most 2^filters kinds a part, so each part's coalitions fit into one short array.
    counted = ["n", *(f"loss{i}" for i in range(len(losses)))]
    hit = F.col("fails").bitwiseAND(F.col("coalition")) > 0
    coalitions = (kinds.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everything))))
                  .groupBy("part", "coalition").agg(F.sum("n").alias("all"), *(F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in counted)))
    parts = coalitions.groupBy("part").agg(F.max("all").alias("all"), F.array_sort(F.collect_list(F.struct("coalition", *counted))).alias("by"))
    parts = parts.select("part", "all", *(F.col("by")[c].alias(c) for c in counted)).withColumn("potential", _potentials(F.col("n"), count))

    orders = F.explode(F.lit([list(p) for p in permutations(range(count))])).alias("order")
    steps = parts.select("*", orders).select("*", F.posexplode("order").alias("at", "index"))
    bit = F.expr("shiftleft(1, index)")
    before = F.aggregate(F.slice("order", 1, F.col("at")), F.lit(0), lambda done, i: done + F.call_function("shiftleft", F.lit(1), i))
    steps = steps.withColumns({"before": before, "bit": bit})
    after, without = F.col("before") + F.col("bit"), F.lit(everything) - F.col("bit")
    removed = F.get("n", after) - F.get("n", "before")
    names = F.lit(list(filters))
    return steps.select(
        "part", F.array_join(F.transform("order", lambda i: F.get(names, i)), "").alias("filter_order"),
        (F.col("at") + 1).alias("step"), F.get(names, "index").alias("filter"), (F.col("all") - F.get("n", after)).alias("kept"),
        removed.alias("removed"), (F.get("n", "bit") - removed).alias("redundant"),
        (F.get("n", F.lit(everything)) - F.get("n", without)).alias("unique_fails"),
        *((F.get(f"loss{i}", after) - F.get(f"loss{i}", "before")).alias(f"{x}_lost") for i, x in enumerate(losses)),
        (F.get("potential", F.lit(everything)) - count * F.get("potential", without)).alias("shapley"))


def judge_documents(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five common filters each document fails, and its labels, by source.

    ``A``: under 200 words; ``B``: fewer than half of the words are distinct; ``C``: over 2 % of
    the characters are capitals A-Z; ``D``: holds one of ``#$%&*|``; ``E``: the same text occurs
    under a smaller ``doc_id``.  Null texts are empty and null sources have an empty name.
    Documents without an id have no smaller one; repeated rows are no copies of each other.
    A document is ``good`` or ``toxic`` if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("_text", _WORD_GAP), "")
    capitals = F.length(F.regexp_replace("_text", "[^A-Z]+", ""))
    read = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("_text")).withColumn("_words", words)
    rows = read.select(
        "doc_id", "part", (F.size("_words") < 200).alias("A"), (100 * F.size(F.array_distinct("_words")) < 50 * F.size("_words")).alias("B"),
        (100 * capitals > 2 * F.length("_text")).alias("C"), F.col("_text").rlike("[#$%&*|]").alias("D"),
        # Two differently seeded hashes stand for the text.
        F.xxhash64("_text").alias("_one"), F.xxhash64(F.lit(1), "_text").alias("_two"))
    said = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = stored(spark, rows, "filter_audit", "documents")
    # Each text's first id comes from partial minima, and the join key holds that id, so many copies of one text spread.
    first = rows.groupBy("_one", "_two").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    return (rows.join(first, ["_one", "_two", "doc_id"], "left").join(said, "doc_id", "left")
            .select("part", "A", "B", "C", "D", (F.col("_first").isNull() & F.col("doc_id").isNotNull()).alias("E"), "good", "toxic"))


def audited_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source of documents, step by step in all 120 orders."""
    judged = judge_documents(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return audit_filters(judged, list("ABCDE"), ["good", "toxic"]).drop("filter")
