"""The corrected trade book, and the positions and first-in-first-out P&L that follow from it.

A trade that was booked several times counts once, as its latest booking.  Reports first
sum trades per day, so running sums see one row per day, however busy a trader or ticker is.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.changes import update_from
from ..operators.relational import delete_where, union_all, union_relations
from ..operators.windows import latest_per_key
from ..session import read_table, stored, work_dir
from ..sources.tables import overwrite_table, read_stored
from .trading import PRICES_SINCE, TRADE_COLUMNS

BOOK_COLUMNS = [*TRADE_COLUMNS, "booked_at"]
_POSITION = ["desk", "trader_name", "ticker"]


def latest_bookings(trade_book: DataFrame) -> DataFrame:
    """One row per trade id, as last booked."""
    return latest_per_key(trade_book, ["trade_id"], [F.col("booked_at").desc()])


def signed_quantity() -> Column:
    """What a trade adds to a position; NULL for trades that are neither bought nor sold."""
    return F.when(F.col("trade_type") == "BUY", F.col("quantity")).when(F.col("trade_type") == "SELL", -F.col("quantity"))


# ---------------------------------------------------------------- corrections

def apply_amendments(trades: DataFrame, amendments: DataFrame) -> DataFrame:
    """Overwrite trades with their latest later booking, NULLs included, and mark them as ``amended``.

    Bookings no later than the stored one change nothing, so amendments can be applied again
    and in any order.  To amend a corrected book further, pass it together with its rejects.
    """
    values = {c: F.col(f"s.{c}") for c in trades.columns if c not in ("trade_id", "amended")}
    return update_from(trades, latest_bookings(amendments), ["trade_id"], values | {"amended": F.lit(True)},
                       F.col("s.booked_at") > F.col("t.booked_at"))


def cannot_be_valued() -> Column:
    return F.col("ticker").isNull() | F.col("quantity").isNull() | F.col("price").isNull()


def correct_trade_book(trade_book: DataFrame, out_dir: str) -> dict[str, str]:
    """Store first bookings, amend them, and move trades that can't be valued to a table of rejects."""
    spark = trade_book.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("trade_book", "rejected_trades")}
    bookings = trade_book.select(*BOOK_COLUMNS)
    first = latest_per_key(bookings, ["trade_id"], [F.col("booked_at").asc()])
    overwrite_table(first.withColumn("amended", F.lit(False)), paths["trade_book"])
    overwrite_table(apply_amendments(read_stored(spark, paths["trade_book"]), bookings), paths["trade_book"])
    amended = read_stored(spark, paths["trade_book"])
    overwrite_table(amended.where(cannot_be_valued()), paths["rejected_trades"])
    overwrite_table(delete_where(amended, cannot_be_valued()), paths["trade_book"])
    return paths


# ---------------------------------------------------------------- quotes and daily values

def quotes_combined(stock_quotes: DataFrame, fx_quotes: DataFrame) -> DataFrame:
    """Stock and currency quotes in one table that names each row's source; columns a feed lacks are NULL."""
    both = union_relations({"stock_quotes": stock_quotes, "fx_quotes": fx_quotes}, "source_relation")
    return both.select("source_relation", "run_date", "ticker", "currency_pair_name", "open", "high", "low", "close", "volume")


def _on_days(spans: DataFrame, start: str, following: str, days: DataFrame, since: date) -> DataFrame:
    """Each row of ``spans`` on every one of ``days`` from ``start`` until before ``following`` (NULL: to the end)."""
    last = days.agg(F.max("valuation_date")).scalar()
    return (spans.withColumns({"__from": F.greatest(F.col(start), F.lit(since)),
                               "__to": F.least(F.date_sub(following, 1), last)})
            .where(F.col("__from") <= F.col("__to"))
            .withColumn("valuation_date", F.explode(F.sequence("__from", "__to")))
            .join(days, "valuation_date", "left_semi").drop("__from", "__to", following))


def daily_portfolio_value(trade_book: DataFrame, stock_quotes: DataFrame, fx_quotes: DataFrame,
                          since: date = PRICES_SINCE) -> DataFrame:
    """Open position per desk and instrument on every quoted day, valued at the last known close.

    Positions and closes each hold until the next one, so both are spread over the days they
    hold and joined on day and ticker.
    """
    quotes = union_all(stock_quotes.select("ticker", "run_date", "close"),
                       fx_quotes.select(F.col("currency_pair_name").alias("ticker"), "run_date", "close"))
    days = quotes.where(F.col("run_date") >= F.lit(since)).select(F.col("run_date").alias("valuation_date")).distinct()
    signed = signed_quantity()
    by_day = Window.partitionBy("desk", "ticker").orderBy("trade_date")
    net = (latest_bookings(trade_book).where(F.col("ticker").isNotNull() & signed.isNotNull())
           .groupBy("desk", "ticker", "trade_date").agg(F.sum(signed).alias("moved"))
           .select("desk", "ticker", "trade_date", F.sum("moved").over(by_day).alias("net_quantity"),
                   F.lead("trade_date").over(by_day).alias("next_trade"))
           .where(F.col("net_quantity") != 0))
    closes = (quotes.groupBy("ticker", "run_date").agg(F.min("close").alias("close"))
              .select("ticker", F.col("run_date").alias("price_date"), "close",
                      F.lead("run_date").over(Window.partitionBy("ticker").orderBy("run_date")).alias("next_quote")))
    held = _on_days(net, "trade_date", "next_trade", days, since)
    return (held.join(_on_days(closes, "price_date", "next_quote", days, since), ["valuation_date", "ticker"], "left")
            .select("valuation_date", "desk", "ticker", "net_quantity", "price_date", "close",
                    (F.col("net_quantity") * F.col("close")).alias("market_value")))


# ---------------------------------------------------------------- first in, first out

def realized_pnl_fifo(trade_book: DataFrame) -> DataFrame:
    """Realized P&L per desk, trader and instrument when the n-th unit sold closes the n-th unit bought.

    With c units closed, the P&L is the price of the first c units sold minus that of the
    first c units bought, so buys and sells need not be paired.  Whole days are summed; only
    on the day in which the c-th unit falls does the order of the trades matter.
    """
    trades = latest_bookings(trade_book).where(
        F.col("trade_type").isin("BUY", "SELL") & F.col("ticker").isNotNull() & F.col("price").isNotNull() & (F.col("quantity") > 0))
    bought, sold = [F.coalesce(F.sum(F.when(F.col("trade_type") == side, F.col("units"))).over(Window.partitionBy(*_POSITION)), F.lit(0))
                    for side in ("BUY", "SELL")]
    day = [*_POSITION, "trade_type", "trade_date"]
    before = F.sum("units").over(Window.partitionBy(*_POSITION, "trade_type").orderBy("trade_date")) - F.col("units")
    days = (trades.groupBy(*day).agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("amount"))
            .withColumns({"closed": F.least(bought, sold), "open": bought - sold, "before": before})
            .withColumn("closing", F.col("closed") - F.col("before")))
    split = days.where((F.col("closing") > 0) & (F.col("closing") < F.col("units"))).select(*day, "closing")
    earlier = F.sum("quantity").over(Window.partitionBy(*day).orderBy("booked_at", "trade_id")) - F.col("quantity")
    closing_units = F.greatest(F.lit(0), F.least(F.col("quantity"), F.col("closing") - F.col("earlier")))
    parts = (trades.join(split, day).withColumn("earlier", earlier)
             .groupBy(*day).agg(F.sum(closing_units * F.col("price")).alias("part")))
    amount = F.when(F.col("closing") >= F.col("units"), F.col("amount")).otherwise(F.coalesce("part", F.lit(0.0)))
    return (days.join(parts, day, "left").groupBy(*_POSITION)
            .agg(F.max("closed").alias("closed_quantity"),
                 F.sum(F.when(F.col("trade_type") == "SELL", amount).otherwise(-amount)).alias("realized_pnl"),
                 F.max("open").alias("open_quantity")))


# ---------------------------------------------------------------- jobs over a tables folder

def trade_book_corrected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = correct_trade_book(read_table(spark, tables_dir, "trade_book"), work_dir(spark, "trade_corrections"))
    return read_stored(spark, paths["trade_book"])


def quotes_combined_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = [read_table(spark, tables_dir, t) for t in ("stock_quotes", "fx_quotes")]
    return stored(spark, quotes_combined(*quotes), "trading", "quotes")


def daily_portfolio_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, t) for t in ("trade_book", "stock_quotes", "fx_quotes")]
    return stored(spark, daily_portfolio_value(*tables), "trading", "daily_portfolio_value")


def realized_pnl_fifo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return realized_pnl_fifo(read_table(spark, tables_dir, "trade_book"))
