"""Two-way text classification by word weights that are learned from the texts themselves.

Each word weighs by how much more often it is used on one side than on the other (naive
Bayes).  Sides come from labels, or from a few seed words whose texts teach the weights of all
others.  Texts repeat a lot in practice, so they are counted first, and each distinct one is
read and scored once; the counts are the only thing that is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..session import stored


def _seen_words(text: str) -> Column:
    return F.array_distinct(tokens(text))


def word_weights(texts: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """``word`` and ``weight`` (log odds of the first side) from texts with ``text`` and their uses on each side, ``one`` and ``two``."""
    total = texts.agg(F.sum("one").alias("one"), F.sum("two").alias("two")).first()
    share = lambda side: F.log((F.sum(side) + smoothing) / F.lit(float(total[side] or 0) + 2 * smoothing))
    return (texts.select(F.explode(_seen_words("text")).alias("word"), "one", "two")
            .groupBy("word").agg((share("one") - share("two")).alias("weight")))


def chances(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """``text`` and ``chance`` of the first side for each distinct text; one half if no word is known."""
    words = texts.select("text", F.explode_outer(_seen_words("text")).alias("word"))
    known = words.join(weights, "word", "left")
    return known.groupBy("text").agg((1 / (1 + F.exp(-F.coalesce(F.sum("weight"), F.lit(0.0))))).alias("chance"))


def weights_from_seeds(texts: DataFrame, one: Sequence[str], two: Sequence[str], rounds: int = 2) -> DataFrame:
    """Word weights taught by seed words of each side; ``texts`` has distinct ``text`` and its ``uses``.

    Texts with more seeds of one side than of the other teach the first weights.  In each
    further round all texts teach, each by its chances so far.
    """
    found = lambda seeds: F.size(F.array_intersect(_seen_words("text"), F.array(*[F.lit(s) for s in seeds])))
    lead = F.signum(found(one) - found(two))
    taught = texts.withColumn("lead", lead).where("lead != 0").select(
        "text", (F.col("uses") * (F.col("lead") > 0).cast("int")).alias("one"), (F.col("uses") * (F.col("lead") < 0).cast("int")).alias("two"))
    for _ in range(rounds):
        weights = stored(texts.sparkSession, word_weights(taught), "text_model", "weights")
        taught = texts.join(chances(texts, weights), "text").select(
            "text", (F.col("uses") * F.col("chance")).alias("one"), (F.col("uses") * (1 - F.col("chance"))).alias("two"))
    return stored(texts.sparkSession, word_weights(taught), "text_model", "weights")
