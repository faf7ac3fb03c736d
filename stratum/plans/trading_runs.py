"""Trading model runs: source checks, the full model build, and incremental mart refresh.

The full build writes every model to its own folder, each reading the stored output of
the one before, in dependency order; a rerun replaces the folders instead of appending.

The incremental refresh adds late and amended trades to sums stored per trade and computes
only the mart rows that they touch again (:class:`~stratum.plans.desk_mart.PnlMarts`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import as_timestamp
from ..operators.quality import check_not_null, check_unique, source_checks
from ..session import read_table, work_dir
from ..sources.tables import overwrite_table, read_stored
from . import trading as T
from .desk_mart import PnlMarts

# Declared source checks of the trading inputs.
SOURCE_NOT_NULL = {
    "trade_book": ["trade_id", "trade_date"],
    "stock_quotes": ["run_date", "ticker"],
    "fx_quotes": ["run_date", "currency_pair_name"],
    "desk_targets": ["region", "desk", "target_allocation"],
}
SOURCE_UNIQUE = {"trade_book": ["trade_id"]}

DEFAULT_CUTOFF = datetime(2024, 4, 1)


def trade_source_tests(trade_book: DataFrame, stock_quotes: DataFrame, fx_quotes: DataFrame,
                       desk_targets: DataFrame) -> DataFrame:
    """The declared not-null and unique checks of the trading sources, one row per check."""
    tables = {"trade_book": trade_book, "stock_quotes": stock_quotes, "fx_quotes": fx_quotes,
              "desk_targets": desk_targets}
    return source_checks(tables, SOURCE_NOT_NULL, SOURCE_UNIQUE)


def ticker_trader_reach(trade_book: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per ticker: exact trade count and a HyperLogLog estimate of distinct traders.

    The estimate merges fixed-size sketches map-side, so a ticker holding a large share
    of the book costs no more shuffle than any other.
    """
    return (trade_book.where(F.col("ticker").isNotNull()).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.approx_count_distinct("trader_name", rsd=relative_error).alias("approx_traders")))


def build_trading_models(spark: SparkSession, trade_book: DataFrame, stock_quotes: DataFrame,
                         fx_quotes: DataFrame, desk_targets: DataFrame, out_dir: str) -> dict[str, str]:
    """Run the whole trading model graph, writing each model; returns model name -> stored path."""
    paths = {name: f"{out_dir}/{name}" for name in [
        "source_checks", "stg_trades", "stg_stock_prices", "stg_fx_rates", "stg_weights",
        "equity_trade_pnl", "fx_trade_pnl", "trade_pnl", "pnl_by_desk", "pnl_vs_target"]}
    read = lambda path: read_stored(spark, path)
    overwrite_table(trade_source_tests(trade_book, stock_quotes, fx_quotes, desk_targets), paths["source_checks"])
    overwrite_table(T.stage_trades(trade_book), paths["stg_trades"])
    overwrite_table(T.stage_stock_prices(stock_quotes), paths["stg_stock_prices"])
    overwrite_table(T.stage_fx_rates(fx_quotes), paths["stg_fx_rates"])
    overwrite_table(T.stage_weights(desk_targets), paths["stg_weights"])
    trades = read(paths["stg_trades"])
    overwrite_table(T.equity_trade_pnl(trades, read(paths["stg_stock_prices"])), paths["equity_trade_pnl"])
    overwrite_table(T.fx_trade_pnl(trades, read(paths["stg_fx_rates"])), paths["fx_trade_pnl"])
    overwrite_table(T.trade_pnl(read(paths["equity_trade_pnl"]), read(paths["fx_trade_pnl"])), paths["trade_pnl"])
    overwrite_table(T.pnl_by_desk(read(paths["trade_pnl"])), paths["pnl_by_desk"])
    overwrite_table(T.pnl_vs_target(read(paths["pnl_by_desk"]), read(paths["stg_weights"])), paths["pnl_vs_target"])
    return paths


# ---------------------------------------------------------------- jobs over a tables folder

def trade_source_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_source_tests(*(read_table(spark, tables_dir, t)
                                for t in ("trade_book", "stock_quotes", "fx_quotes", "desk_targets")))


def trade_not_null_check_job(spark: SparkSession, tables_dir: str,
                             cols: tuple[str, ...] = ("trade_id", "trade_date")) -> DataFrame:
    return check_not_null(read_table(spark, tables_dir, "trade_book"), list(cols))


def trade_id_uniqueness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_unique(read_table(spark, tables_dir, "trade_book"), "trade_id")


def ticker_trader_reach_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker_trader_reach(read_table(spark, tables_dir, "trade_book"))


def trading_pnl_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "trading_models")
    paths = build_trading_models(spark, *(read_table(spark, tables_dir, t)
                                          for t in ("trade_book", "stock_quotes", "fx_quotes", "desk_targets")),
                                 out_dir=out)
    return read_stored(spark, paths["pnl_vs_target"])


def refreshed_marts(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> PnlMarts:
    """Build the desk and allocation marts from trades booked before ``cutoff``, store them, then refresh both with the rest."""
    book = read_table(spark, tables_dir, "trade_book")
    marts = PnlMarts(spark, work_dir(spark, "pnl_incremental"), T.stage_stock_prices(read_table(spark, tables_dir, "stock_quotes")),
                     T.stage_fx_rates(read_table(spark, tables_dir, "fx_quotes")), T.stage_weights(read_table(spark, tables_dir, "desk_targets")))
    is_early = F.coalesce(F.col("booked_at") < as_timestamp(cutoff), F.lit(False))
    marts.apply(book.where(is_early), 0)
    marts.apply(book.where(~is_early), 1)
    return marts


def pnl_by_desk_incremental_job(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    return refreshed_marts(spark, tables_dir, cutoff).desk_mart()


def pnl_vs_target_incremental_job(spark: SparkSession, tables_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    return refreshed_marts(spark, tables_dir, cutoff).target_mart()


# ---------------------------------------------------------------- trade book quality reports

KNOWN_DESKS = (T.EQUITY_DESK, T.FX_DESK)


def unquoted_trades(trade_book: DataFrame, stock_prices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Desk trades that drop out of the P&L models because no quote exists for their instrument and date."""
    trades = T.stage_trades(trade_book).where(F.col("desk").isin(*KNOWN_DESKS))
    quotes = (stock_prices.select(F.lit(T.EQUITY_DESK).alias("q_desk"), F.col("ticker").alias("q_ticker"),
                                  F.col("run_date").alias("q_date"))
              .unionByName(fx_rates.select(F.lit(T.FX_DESK).alias("q_desk"),
                                           F.col("currency_pair_name").alias("q_ticker"),
                                           F.col("run_date").alias("q_date"))))
    cond = ((F.col("desk") == F.col("q_desk")) & (F.col("ticker") == F.col("q_ticker"))
            & (F.col("trade_date") == F.col("q_date")))
    return trades.join(quotes, cond, "left_anti").select("trade_id", "trade_date", "desk", "ticker", "trader_name")


def desk_name_variants(trade_book: DataFrame) -> DataFrame:
    """Desk spellings that miss the exact desk names the models select on, with the desk they resemble."""
    folded = F.lower(F.trim(F.col("desk")))
    resembles = F.coalesce(*[F.when(folded == d.lower(), F.lit(d)) for d in KNOWN_DESKS])
    return (trade_book.where(~F.col("desk").isin(*KNOWN_DESKS))
            .groupBy("desk").agg(F.count(F.lit(1)).alias("n_trades"))
            .withColumn("resembles", resembles))


def late_bookings(trade_book: DataFrame, days: int = 1) -> DataFrame:
    """Trades booked more than ``days`` calendar days after their trade date, with the delay."""
    delay = F.datediff(F.to_date("booked_at"), F.col("trade_date"))
    return (trade_book.withColumn("days_late", delay).where(F.col("days_late") > days)
            .select("trade_id", "trade_date", "booked_at", "desk", "ticker", "days_late"))


def unquoted_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unquoted_trades(read_table(spark, tables_dir, "trade_book"),
                           T.stage_stock_prices(read_table(spark, tables_dir, "stock_quotes")),
                           T.stage_fx_rates(read_table(spark, tables_dir, "fx_quotes")))


def desk_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return desk_name_variants(read_table(spark, tables_dir, "trade_book"))


def late_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_bookings(read_table(spark, tables_dir, "trade_book"))


def trader_positions(trade_book: DataFrame) -> DataFrame:
    """Per desk, trader and instrument: bought and sold quantity, net position and gross notional."""
    trades = T.stage_trades(trade_book).where(F.col("desk").isin(*KNOWN_DESKS))
    buy, sell = F.col("trade_type") == "BUY", F.col("trade_type") == "SELL"
    notional = F.abs(F.col("quantity") * F.col("price"))
    return (trades.groupBy("desk", "trader_name", "ticker")
            .agg(F.coalesce(F.sum(F.when(buy, F.col("quantity"))), F.lit(0).cast("bigint")).alias("bought"),
                 F.coalesce(F.sum(F.when(sell, F.col("quantity"))), F.lit(0).cast("bigint")).alias("sold"),
                 F.sum(F.when(buy | sell, notional)).alias("gross_notional"),
                 F.count(F.lit(1)).alias("n_trades"))
            .withColumn("net_position", F.col("bought") - F.col("sold")))


def restated_quotes(stock_quotes: DataFrame) -> DataFrame:
    """(ticker, day) delivered more than once with different closing prices."""
    return (stock_quotes.groupBy("ticker", "run_date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("close").alias("n_closes"),
                 F.min("close").alias("min_close"), F.max("close").alias("max_close"))
            .where(F.col("n_closes") > 1))


def quote_gaps(stock_quotes: DataFrame) -> DataFrame:
    """Business days (Monday to Friday) between a ticker's first and last quote that have no quote.

    Each ticker's calendar is generated from its own date range (bounded by the length of
    the range, not by the number of rows) and anti-joined with the quotes.
    """
    spans = stock_quotes.groupBy("ticker").agg(F.min("run_date").alias("first"), F.max("run_date").alias("last"))
    days = spans.select("ticker", F.explode(F.sequence("first", "last")).alias("run_date"))
    business = days.where(~F.dayofweek("run_date").isin(1, 7))
    quoted = stock_quotes.select("ticker", "run_date").distinct()
    return business.join(quoted, ["ticker", "run_date"], "left_anti")


def trader_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trader_positions(read_table(spark, tables_dir, "trade_book"))


def restated_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restated_quotes(read_table(spark, tables_dir, "stock_quotes"))


def quote_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quote_gaps(read_table(spark, tables_dir, "stock_quotes"))
