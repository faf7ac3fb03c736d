"""Risk and compliance reports on the trade book: off-market prices and value at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import union_all
from ..session import read_table
from .positions import latest_bookings, signed_quantity


def off_market_trades(trade_book: DataFrame, stock_quotes: DataFrame, fx_quotes: DataFrame) -> DataFrame:
    """Trades booked at a price outside the range in which their instrument traded that day.

    A day that was quoted more than once has its widest range.  Trades without a quote that
    day can't be judged and don't appear.
    """
    quotes = union_all(stock_quotes.select("ticker", "run_date", "low", "high"),
                       fx_quotes.select(F.col("currency_pair_name").alias("ticker"), "run_date", "low", "high"))
    ranges = (quotes.groupBy("ticker", F.col("run_date").alias("trade_date"))
              .agg(F.min("low").alias("day_low"), F.max("high").alias("day_high")))
    price = F.col("price")
    outside = (F.when(price < F.col("day_low"), F.col("day_low") - price)
               .when(price > F.col("day_high"), price - F.col("day_high")))
    return (latest_bookings(trade_book).join(ranges, ["ticker", "trade_date"]).withColumn("outside_by", outside)
            .where(F.col("outside_by").isNotNull())
            .select("trade_id", "trade_date", "trader_name", "desk", "ticker", "price", "day_low", "day_high", "outside_by"))


def desk_value_at_risk(trade_book: DataFrame, stock_quotes: DataFrame) -> DataFrame:
    """What each desk could lose in a day on its stock holdings, by replaying every past day's price moves.

    A ticker moves only on days with a quote of its own, so moves come from its quotes alone and
    join the holdings on the ticker; other days count as no move.  What is gathered per desk is
    one number per quoted day.
    """
    last_day = stock_quotes.agg(F.max("run_date")).scalar()
    closes = stock_quotes.groupBy("ticker", "run_date").agg(F.min("close").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("run_date"))
    moves = closes.select("ticker", "run_date", F.coalesce(F.try_divide("close", before) - 1, F.lit(0.0)).alias("move"))
    last_prices = closes.groupBy("ticker").agg(F.max_by("close", "run_date").alias("price"))
    holdings = (latest_bookings(trade_book).where(F.col("trade_date") <= last_day)
                .groupBy("desk", "ticker").agg(F.sum(signed_quantity()).alias("net_quantity"))
                .where(F.col("net_quantity") != 0).join(last_prices, "ticker")
                .select("desk", "ticker", (F.col("net_quantity") * F.col("price")).alias("value")))
    results = (holdings.join(moves, "ticker").groupBy("desk", "run_date")
               .agg(F.sum(F.col("value") * F.col("move")).alias("result")))
    days = F.array_sort(F.collect_set("run_date"))
    scenarios = stock_quotes.agg(F.slice(days, 2, F.greatest(F.size(days), F.lit(1))).alias("days")).scalar()
    desks = holdings.groupBy("desk").agg(F.sum("value").alias("market_value")).withColumn("days", scenarios)
    daily = desks.select("desk", "market_value", F.explode_outer("days").alias("run_date")).join(results, ["desk", "run_date"], "left")
    outcome = F.when(F.col("run_date").isNotNull(), F.struct(F.coalesce("result", F.lit(0.0)).alias("result"), "run_date"))
    ranked = (daily.groupBy("desk", "market_value").agg(F.array_sort(F.collect_list(outcome)).alias("worst"))
              .withColumn("scenarios", F.size("worst").cast("long")))
    rank = lambda share: F.ceil(F.col("scenarios") / share).cast("int")
    loss = lambda share: -F.get("worst", rank(share) - 1)["result"]
    tail = F.aggregate(F.slice("worst", 1, rank(20)), F.lit(0.0), lambda total, day: total + day["result"])
    return ranked.select(last_day.alias("valuation_date"), "desk", "market_value", "scenarios", loss(20).alias("var_95"),
                         loss(100).alias("var_99"), (-F.try_divide(tail, rank(20))).alias("shortfall_95"),
                         F.get("worst", F.lit(0))["run_date"].alias("worst_date"))


# ---------------------------------------------------------------- jobs over a tables folder

def off_market_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off_market_trades(*(read_table(spark, tables_dir, t) for t in ("trade_book", "stock_quotes", "fx_quotes")))


def desk_value_at_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return desk_value_at_risk(read_table(spark, tables_dir, "trade_book"), read_table(spark, tables_dir, "stock_quotes"))
