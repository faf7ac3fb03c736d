"""Trade-note analysis: sentiment, the market signal behind each trade, a driver label, and the side a note suggests.

Notes repeat, so each distinct one is analysed once, with word weights learned from all notes
(:mod:`stratum.operators.text_model`), and the result is joined back to the trades.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import answer_candidates, clauses, query_words, tokens
from ..operators.relational import spread
from ..operators.text_model import chances, weights_from_seeds, word_weights
from ..session import read_table, stored, work_dir
from ..sources.tables import overwrite_table, read_stored
from .trading import TRADE_COLUMNS, stage_trades

MARKET_SIGNAL, EXECUTION_STRATEGY = "Market Signal", "Execution Strategy"
# A few words whose meaning is plain; the notes that use them teach the weights of all other words.
DRIVER_SEEDS = (["momentum", "guidance", "earnings", "signal", "news"], ["client", "order", "executed", "rebalanced", "unwind"])
SENTIMENT_SEEDS = (["beat", "strong", "gain", "rally", "breakout"], ["weak", "miss", "loss", "risk", "thin"])


def distinct_notes(trades: DataFrame) -> DataFrame:
    """Each distinct note as ``text``, with its ``uses``."""
    notes = trades.where(F.col("notes").isNotNull()).groupBy(F.col("notes").alias("text")).agg(F.count("*").alias("uses"))
    return stored(trades.sparkSession, notes, "notes", "texts")


def signal_answers(texts: DataFrame) -> DataFrame:
    """``text`` and its ``answers``: clauses ranked by how rare, over all notes, their words about market signals are."""
    wanted = F.array(*[F.lit(w) for w in query_words()])
    uses = texts.select("uses", F.explode(F.array_intersect(tokens("text"), wanted)).alias("word")).groupBy("word").agg(F.sum("uses").alias("uses"))
    total = texts.agg(F.sum("uses")).first()[0] or 0
    rarity = {r["word"]: log(1 + (total - r["uses"] + 0.5) / (r["uses"] + 0.5)) for r in uses.collect()}
    clause = texts.select("uses", F.explode(clauses("text")).alias("clause"))
    mean = clause.agg(F.sum(F.col("uses") * F.size(tokens("clause"))) / F.sum("uses")).first()[0] or 1.0
    return texts.select("text", answer_candidates("text", rarity, mean).alias("answers"))


def note_sentiment(trades: DataFrame) -> DataFrame:
    """Sentiment between -1 and 1 for each trade note; 0 where no word tells."""
    texts = distinct_notes(trades)
    return _back(trades, _sentiments(texts)).select("trade_id", "notes", "sentiment")


def _sentiments(texts: DataFrame) -> DataFrame:
    return chances(texts, weights_from_seeds(texts, *SENTIMENT_SEEDS)).select("text", (2 * F.col("chance") - 1).alias("sentiment"))


def _back(trades: DataFrame, analysed: DataFrame) -> DataFrame:
    return trades.join(analysed, F.col("notes") == F.col("text")).drop("text")


def note_signal_answer(trades: DataFrame) -> DataFrame:
    """Ranked candidate answers to what market signal drove the trade, and the best one."""
    return _back(trades, signal_answers(distinct_notes(trades))).select(
        "trade_id", "notes", "answers", F.get(F.col("answers"), 0)["answer"].alias("signal"))


def _classified(texts: DataFrame) -> DataFrame:
    """Each note with its ``signal``, both together as ``classified_text``, and its ``trade_driver``."""
    signal = F.get(F.col("answers"), 0)["answer"]
    joined = stored(texts.sparkSession, signal_answers(texts).join(texts, "text").select(
        F.col("text").alias("note"), signal.alias("signal"), F.concat("text", F.lit(": "), F.coalesce(signal, F.lit(""))).alias("text"), "uses"),
        "notes", "classified")
    driver = F.when(F.col("chance") >= 0.5, MARKET_SIGNAL).otherwise(EXECUTION_STRATEGY)
    return (joined.join(chances(joined, weights_from_seeds(joined, *DRIVER_SEEDS)), "text")
            .select(F.col("note").alias("text"), "signal", F.col("text").alias("classified_text"), driver.alias("trade_driver")))


def note_driver_class(trades: DataFrame) -> DataFrame:
    """'Market Signal' or 'Execution Strategy' for each note joined with its extracted signal."""
    return _back(trades, _classified(distinct_notes(trades))).select("trade_id", "classified_text", "trade_driver")


def trade_note_entities(trades: DataFrame) -> DataFrame:
    """For each trade with a note: the nine trade columns, sentiment, signal and driver label."""
    texts = distinct_notes(trades)
    analysed = _sentiments(texts).join(_classified(texts), "text")
    return _back(trades, analysed).select(*TRADE_COLUMNS, "sentiment", "signal", "trade_driver")


def trader_drivers(entities: DataFrame) -> DataFrame:
    """Per trader and driver label: trades, the distinct signals in order, and percent of the trader's classified trades."""
    grouped = (entities.where(F.col("trade_driver").isNotNull()).groupBy("trader_name", "trade_driver")
               .agg(F.count(F.lit(1)).alias("total_trades"), F.sort_array(F.collect_set("signal")).alias("signals_used")))
    share = F.col("total_trades") * F.lit(100.0) / F.sum("total_trades").over(Window.partitionBy("trader_name"))
    return (grouped.withColumn("driver_percentage", F.round(share, 2))
            .orderBy("trader_name", F.col("total_trades").desc(), "trade_driver"))


def trade_side_from_notes(trade_book: DataFrame) -> DataFrame:
    """The side that each trade's note suggests, beside the booked one, to find trades booked on the wrong side or without one.

    Learned from the notes of all buys and sells.  Case and outer white space of a note don't
    matter; copies of a row count once in the result.
    """
    text = F.lower(F.regexp_replace("notes", r"^\s+|\s+$", ""))
    rows = trade_book.withColumn("text", text).where("text != ''").select("trade_id", "booked_at", "trade_type", "text")
    texts = stored(trade_book.sparkSession, rows.groupBy("text").agg(
        F.count_if(F.col("trade_type") == "BUY").alias("one"), F.count_if(F.col("trade_type") == "SELL").alias("two")), "notes", "sides")
    buy = F.col("chance") >= 0.5
    return (rows.dropDuplicates(["trade_id", "booked_at"]).join(chances(texts, word_weights(texts)), "text")
            .select("trade_id", "booked_at", "trade_type", F.when(buy, "BUY").otherwise("SELL").alias("suggested_type"),
                    F.greatest("chance", 1 - F.col("chance")).alias("confidence")))


# ---------------------------------------------------------------- jobs over a tables folder

def _trades(spark, tables_dir):
    return spread(stage_trades(read_table(spark, tables_dir, "trade_book")).where(F.col("notes").isNotNull()))


def trade_note_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'note_entities')}/int_extracted_entities"
    overwrite_table(trade_note_entities(_trades(spark, tables_dir)), path)
    return read_stored(spark, path)


def trader_drivers_job(spark, tables_dir):
    return trader_drivers(trade_note_entities_job(spark, tables_dir))


def note_sentiment_job(spark, tables_dir):
    return note_sentiment(_trades(spark, tables_dir))


def note_signal_answer_job(spark, tables_dir):
    return note_signal_answer(_trades(spark, tables_dir))


def note_driver_class_job(spark, tables_dir):
    return note_driver_class(_trades(spark, tables_dir))


def trade_side_from_notes_job(spark, tables_dir):
    return trade_side_from_notes(read_table(spark, tables_dir, "trade_book"))
