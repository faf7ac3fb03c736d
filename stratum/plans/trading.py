"""Trading desk P&L models.

Staging -> buy/sell matching -> execution quality -> per-trade P&L -> daily desk mart ->
allocation-versus-target mart, plus the reports read from the desk mart.

Semantics kept on purpose (the models are reproduced as the desk defines them):

* Matching is many-to-many, not first-in-first-out: every buy pairs with every sell of
  the same ticker and trader on or after its date; the sell quantity is ignored and a
  repeated trade row pairs once per copy.
* Each pair is attached to both of its trades (one row per quoted leg), and the desk
  mart sums over those rows, so P&L and quantity are counted once per leg.
* FX P&L is converted with the sell day's closing rate, even for pairs quoted in dollars;
  FX pairs without a rate that day are dropped.

Scale notes: the pair join is an equi-join on (ticker, trader) with the date inequality
as a residual condition, so its output is the semantic pair count and nothing more; a
(ticker, trader) group with many buys is split, so its pairs are built by many tasks.  Legs are
found before trades are paired, so only trades are shuffled, never pairs, of which there are many
more; and only for the few ids with several trades are legs looked up by id.  Quotes and rates join by shuffle unless adaptive execution finds them small at run time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from ..operators.relational import union_all
from ..operators.windows import running_total
from ..session import read_table, stored

EQUITY_DESK = "Equity Desk"
FX_DESK = "FX Desk"
PRICES_SINCE = date(2024, 1, 1)

# Execution labels of the desk's reporting vocabulary.
BETTER_OPEN, WORSE_OPEN, EQUAL_OPEN = "Better than open", "Worse than open", "Equal to open"
BETTER_CLOSE, WORSE_CLOSE, EQUAL_CLOSE = "Better than close", "Worse than close", "Equal to close"
BEST_PRICE, WORST_PRICE, MIDDLE_PRICE = "Best price of day", "Worst price of day", "Middle price of day"

TRADE_SCHEMA = StructType([
    StructField("trade_id", LongType()), StructField("trade_date", DateType()), StructField("trader_name", StringType()),
    StructField("desk", StringType()), StructField("ticker", StringType()), StructField("quantity", LongType()),
    StructField("price", DoubleType()), StructField("trade_type", StringType()), StructField("notes", StringType())])
TRADE_COLUMNS = TRADE_SCHEMA.names

LEG_COLUMNS = ["trade_id", "trade_date", "trader_name", "desk", "ticker", "quantity", "trade_price",
               "trade_type", "notes", "day_open", "day_close", "vs_open_performance_pct",
               "vs_close_performance_pct", "market_daily_performance_pct", "vs_open_price",
               "vs_close_price", "price_performance", "relative_performance_pct"]

PAIR_COLUMNS = ["pnl", "pnl_usd", "buy_trade_id", "sell_trade_id", "buy_date", "sell_date",
                "buy_price", "sell_price", "sell_notes"]

TRADE_PNL_COLUMNS = LEG_COLUMNS + PAIR_COLUMNS
# What a pair carries of the trade row that it is attached to.
_FOUND = ["leg", "day_open", "day_close", *[c for c in LEG_COLUMNS if c.endswith("_pct")]]

DESK_MART_COLUMNS = ["desk", "ticker", "trade_date", "region", "total_trades", "total_quantity",
                     "total_pnl_usd", "avg_trade_size", "avg_pnl_usd", "avg_vs_open_performance_pct",
                     "avg_vs_close_performance_pct", "avg_market_performance_pct",
                     "avg_relative_performance_pct", "best_price_trades", "worst_price_trades",
                     "middle_price_trades", "cumulative_pnl_usd"]

TARGET_MART_COLUMNS = ["trade_date", "desk", "region", "target_allocation", "portfolio_value_usd",
                       "total_portfolio_value_usd", "portfolio_vs_open_performance",
                       "portfolio_vs_close_performance", "portfolio_market_performance",
                       "portfolio_relative_performance", "total_best_price_trades",
                       "total_worst_price_trades", "total_middle_price_trades", "actual_allocation",
                       "allocation_variance", "allocation_status"]


# ---------------------------------------------------------------- staging

def stage_trades(trade_book: DataFrame) -> DataFrame:
    """The nine trade columns of the trade book, unchanged (the booking time is not carried)."""
    return trade_book.select(*TRADE_COLUMNS)


def stage_stock_prices(stock_quotes: DataFrame, since: date = PRICES_SINCE) -> DataFrame:
    """Daily stock bars from ``since`` on, with price columns renamed for the P&L models."""
    return (stock_quotes.where(F.col("run_date") >= F.lit(since))
            .select("run_date", "ticker", F.col("open").alias("open_price"), F.col("high").alias("high_price"),
                    F.col("low").alias("low_price"), F.col("close").alias("close_price"), "volume"))


def stage_fx_rates(fx_quotes: DataFrame, since: date = PRICES_SINCE) -> DataFrame:
    """Daily currency bars from ``since`` on, with rate columns renamed for the FX model."""
    return (fx_quotes.where(F.col("run_date") >= F.lit(since))
            .select("run_date", "currency_pair_name", F.col("open").alias("open_rate"),
                    F.col("high").alias("high_rate"), F.col("low").alias("low_rate"),
                    F.col("close").alias("close_rate")))


def stage_weights(desk_targets: DataFrame) -> DataFrame:
    """Target share of P&L per region and desk."""
    return desk_targets.select("region", "desk", "target_allocation")


# ---------------------------------------------------------------- matching

def _split_large_groups(buys: DataFrame, sells: DataFrame, trades: DataFrame, group_buys: int) -> tuple[DataFrame, DataFrame]:
    """Deal the buys of each (ticker, trader) over parts of about ``group_buys``; sells go to every part of their group.

    Groups are counted in ``trades``, which the buys come from.
    """
    large = (trades.where(F.col("trade_type") == "BUY").groupBy(F.col("ticker").alias("l_ticker"), F.col("trader_name").alias("l_trader"))
             .agg(F.ceil(F.count(F.lit(1)) / group_buys).cast("int").alias("parts")).where(F.col("parts") > 1))
    large = F.broadcast(large)  # at most one row per ``group_buys`` trades
    parts = F.coalesce("parts", F.lit(1))
    dealt = buys.join(large, (F.col("ticker") == F.col("l_ticker")) & (F.col("trader_name") == F.col("l_trader")), "left")
    copied = sells.join(large, (F.col("s_ticker") == F.col("l_ticker")) & (F.col("s_trader") == F.col("l_trader")), "left")
    return (dealt.withColumn("part", F.pmod(F.hash("buy_trade_id"), parts)).drop("l_ticker", "l_trader", "parts"),
            copied.withColumn("s_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("l_ticker", "l_trader", "parts"))


def _repeated_ids(trades: DataFrame) -> DataFrame:
    """Ids with several rows; stored, so that the few that there are join without a shuffle of the trades."""
    ids = trades.groupBy(F.col("trade_id").alias("r_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("r_id")
    return stored(trades.sparkSession, ids, "trading", "repeated_ids")


def _with_legs(side: DataFrame, trades: DataFrame, bars: DataFrame, repeated: DataFrame) -> DataFrame:
    """The buys or sells of ``trades``, once for each quoted trade row of their id, with its bar and scores.

    That row is in ``other``, or is the trade itself where this is NULL, as for all ids that are not ``repeated``.
    """
    again = F.col("trade_id") == F.col("r_id")
    percentages = {name: score for name, score in execution_scores("price").items() if name.endswith("_pct")}
    quoted = lambda rows: (rows.join(bars, (F.col("ticker") == F.col("q_ticker")) & (F.col("trade_date") == F.col("q_date")))
                           .drop("q_ticker", "q_date").withColumns(percentages))
    row = F.struct(*TRADE_COLUMNS)
    others = quoted(trades.join(repeated, again, "left_semi")).select(
        F.col("trade_id").alias("r_id"), row.alias("other"), "day_open", "day_close", *percentages)
    looked_up = side.join(repeated, again, "left_semi").join(others, again).drop("r_id")
    alone = quoted(side.where(F.col("trade_id").isNotNull()).join(repeated, again, "left_anti"))
    return union_all(alone.withColumn("other", F.lit(None).cast(others.schema["other"].dataType)), looked_up)


def _leg(own: dict[str, Column | str]) -> Column:
    """The scored trade row that a pair is attached to: ``other``, or the trade with the columns ``own``."""
    return F.struct(*[F.when(F.col("other").isNull(), F.col(c) if isinstance(c, str) else c).otherwise(F.col(f"other.{name}")).alias(name)
                      for name, c in own.items()])


def _pairs(trades: DataFrame, desk: str, same_day: bool, group_buys: int | None = None,
           legs: Callable[[DataFrame, DataFrame], DataFrame] | None = None, leg_of: str = "BUY") -> DataFrame:
    """Pairs of a desk; with ``legs``, once for each scored trade row (``leg``) of their buy's or sell's id."""
    t = trades.where(F.col("desk") == desk)
    sides = {side: t.where(F.col("trade_type") == side) for side in ("BUY", "SELL")}
    carried = {"BUY": [], "SELL": []}
    if legs is not None:
        sides[leg_of] = legs(sides[leg_of], t)
        carried[leg_of] = ["other", *_FOUND[1:], F.col("notes").alias("leg_notes") if leg_of == "BUY" else F.col("quantity").alias("leg_quantity")]
    b = sides["BUY"].select(
        F.col("trade_id").alias("buy_trade_id"), F.col("trade_date").alias("buy_date"),
        "trader_name", "desk", "ticker", "quantity", F.col("price").alias("buy_price"), *carried["BUY"])
    s = sides["SELL"].select(
        F.col("trade_id").alias("sell_trade_id"), F.col("trade_date").alias("sell_date"),
        F.col("trader_name").alias("s_trader"), F.col("ticker").alias("s_ticker"),
        F.col("price").alias("sell_price"), F.col("notes").alias("sell_notes"), *carried["SELL"])
    date_cond = (F.col("buy_date") == F.col("sell_date")) if same_day else (F.col("buy_date") <= F.col("sell_date"))
    cond = (F.col("ticker") == F.col("s_ticker")) & (F.col("trader_name") == F.col("s_trader")) & date_cond
    if group_buys:
        b, s = _split_large_groups(b, s, t, group_buys)
        cond = cond & (F.col("part") == F.col("s_part"))
    # A leg's rows stand together when its side leads; they then take little room in a file.
    first, second = (s, b) if legs is not None and leg_of == "SELL" else (b, s)
    pairs = first.join(second, cond, "inner").withColumn("pnl", (F.col("sell_price") - F.col("buy_price")) * F.col("quantity"))
    if legs is None:
        return pairs
    of = leg_of.lower()
    own = {"trade_id": f"{of}_trade_id", "trade_date": f"{of}_date", "trader_name": "trader_name", "desk": "desk", "ticker": "ticker",
           "quantity": "quantity" if leg_of == "BUY" else "leg_quantity", "price": f"{of}_price", "trade_type": F.lit(leg_of),
           "notes": "leg_notes" if leg_of == "BUY" else "sell_notes"}
    return pairs.withColumn("leg", _leg(own))


def match_equity_trades(trades: DataFrame, group_buys: int = 50_000, legs: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                        leg_of: str = "BUY") -> DataFrame:
    """Every equity buy paired with every sell of the same ticker and trader on or after its date.

    With ``legs``, which finds the scored trade rows of one side's ids, a pair comes once for each
    row that has the id of its buy (``leg_of="BUY"``) or of its sell: in ``leg``, with its bar and scores.
    """
    return (_pairs(trades, EQUITY_DESK, same_day=False, group_buys=group_buys, legs=legs, leg_of=leg_of)
            .withColumn("pnl_usd", F.col("pnl"))
            .select("buy_trade_id", "buy_date", "trader_name", "desk", "ticker", "quantity", "buy_price",
                    "sell_trade_id", "sell_date", "sell_price", "sell_notes", "pnl", "pnl_usd", *(_FOUND if legs is not None else [])))


def match_fx_trades(trades: DataFrame, fx_rates: DataFrame, legs: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                    leg_of: str = "BUY") -> DataFrame:
    """Every FX buy paired with every same-day sell of the pair and trader, converted at that day's close.

    ``fx_rates`` is the staged rate table (already cut to the reporting period); ``legs`` work as
    in :func:`match_equity_trades`.
    """
    rates = fx_rates.select(F.col("currency_pair_name").alias("r_pair"), F.col("run_date").alias("r_date"),
                            "close_rate")
    pairs = _pairs(trades, FX_DESK, same_day=True, legs=legs, leg_of=leg_of)
    joined = pairs.join(rates, (F.col("ticker") == F.col("r_pair")) & (F.col("sell_date") == F.col("r_date")))
    return (joined.withColumn("pnl_usd", F.col("pnl") * F.col("close_rate"))
            .select("buy_trade_id", "buy_date", "trader_name", "desk", "ticker", "quantity", "buy_price",
                    "sell_trade_id", "sell_date", "sell_price", "sell_notes", "close_rate", "pnl", "pnl_usd", *(_FOUND if legs is not None else [])))


# ---------------------------------------------------------------- execution quality

def _pct(x: Column) -> Column:
    return F.round(x * F.lit(100.0), 2)


def execution_scores(price: str = "trade_price") -> dict[str, Column]:
    """Scores of a trade at ``price`` against its day's bar, ``day_open`` and ``day_close``.

    BUY trades gain when below the reference price, SELL trades when above; other trade
    types get NULL in the side-dependent columns.
    """
    p, o, c = F.col(price), F.col("day_open"), F.col("day_close")
    buy = F.col("trade_type") == "BUY"
    sell = F.col("trade_type") == "SELL"

    def label(better: Column, worse: Column, b: str, w: str, e: str) -> Column:
        return F.when(better, b).when(worse, w).otherwise(e)

    def side(buy_value: Column, sell_value: Column) -> Column:
        return F.when(buy, buy_value).when(sell, sell_value)

    return {
        "vs_open_performance_pct": side(_pct((o - p) / o), _pct((p - o) / o)),
        "vs_close_performance_pct": side(_pct((c - p) / c), _pct((p - c) / c)),
        "market_daily_performance_pct": _pct((c - o) / o),
        "vs_open_price": side(label(p < o, p > o, BETTER_OPEN, WORSE_OPEN, EQUAL_OPEN),
             label(p > o, p < o, BETTER_OPEN, WORSE_OPEN, EQUAL_OPEN)),
        "vs_close_price": side(label(p < c, p > c, BETTER_CLOSE, WORSE_CLOSE, EQUAL_CLOSE),
             label(p > c, p < c, BETTER_CLOSE, WORSE_CLOSE, EQUAL_CLOSE)),
        "price_performance": side(label((p < o) & (p < c), (p > o) & (p > c), BEST_PRICE, WORST_PRICE, MIDDLE_PRICE),
             label((p > o) & (p > c), (p < o) & (p < c), BEST_PRICE, WORST_PRICE, MIDDLE_PRICE)
             ),
        "relative_performance_pct": side(_pct((c - p) / p), _pct((p - o) / o)),
    }


def score_executions(legs: DataFrame) -> DataFrame:
    """Trades with ``trade_price``, ``day_open`` and ``day_close``, scored against the day's bar."""
    return legs.select("trade_id", "trade_date", "trader_name", "desk", "ticker", "quantity", "trade_price", "trade_type",
                       "notes", "day_open", "day_close", *[score.alias(name) for name, score in execution_scores().items()])


def _stock_bars(stock_prices: DataFrame) -> DataFrame:
    return stock_prices.select(F.col("ticker").alias("q_ticker"), F.col("run_date").alias("q_date"),
                               F.col("open_price").alias("day_open"), F.col("close_price").alias("day_close"))


def _fx_bars(fx_rates: DataFrame) -> DataFrame:
    return fx_rates.select(F.col("currency_pair_name").alias("q_ticker"), F.col("run_date").alias("q_date"),
                           F.col("open_rate").alias("day_open"), F.col("close_rate").alias("day_close"))


def _quality(trades: DataFrame, bars: DataFrame) -> DataFrame:
    return score_executions(trades.join(bars, (F.col("ticker") == F.col("q_ticker")) & (F.col("trade_date") == F.col("q_date")))
                            .withColumnRenamed("price", "trade_price"))


def execution_quality(trades: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Each equity trade scored against every staged quote row of its ticker and date."""
    return _quality(trades.where(F.col("desk") == EQUITY_DESK), _stock_bars(stock_prices))


def fx_execution_quality(trades: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each FX trade scored against every staged rate row of its pair and date."""
    return _quality(trades.where(F.col("desk") == FX_DESK), _fx_bars(fx_rates))


# ---------------------------------------------------------------- trade P&L

def _attach_pairs(match: Callable[..., DataFrame], trades: DataFrame, bars: DataFrame) -> DataFrame:
    """The pairs that ``match`` finds in a desk's trades, attached to the quoted rows of both ids; once where both are the same."""
    legs = partial(_with_legs, bars=bars, repeated=_repeated_ids(trades))
    bought = match(legs=legs, leg_of="BUY")
    sold = match(legs=legs, leg_of="SELL").where(~F.col("buy_trade_id").eqNullSafe(F.col("sell_trade_id")))
    # Labels are long and follow from the prices, so they are not shuffled.
    labels = {name: score for name, score in execution_scores().items() if not name.endswith("_pct")}
    rows = [pairs.select(*[F.col(f"leg.{c}").alias({"price": "trade_price"}.get(c, c)) for c in TRADE_COLUMNS], *_FOUND[1:], *PAIR_COLUMNS)
            .withColumns(labels) for pairs in (bought, sold)]
    return union_all(*rows).select(*TRADE_PNL_COLUMNS)


def equity_trade_pnl(trades: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Each equity pair attached to each of its quoted trades: 27 columns."""
    return _attach_pairs(partial(match_equity_trades, trades), trades.where(F.col("desk") == EQUITY_DESK), _stock_bars(stock_prices))


def fx_trade_pnl(trades: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each same-day FX pair attached to each of its quoted trades."""
    return _attach_pairs(partial(match_fx_trades, trades, fx_rates), trades.where(F.col("desk") == FX_DESK), _fx_bars(fx_rates))


def trade_pnl(equity: DataFrame, fx: DataFrame) -> DataFrame:
    """Both desks' trade P&L rows (a bag union)."""
    return union_all(equity.select(*TRADE_PNL_COLUMNS), fx.select(*TRADE_PNL_COLUMNS))


# ---------------------------------------------------------------- marts

def region_of(ticker: Column) -> Column:
    """Currency pairs (with a ``/``) book in Europe, stocks in North America."""
    return F.when(ticker.contains("/"), "Europe").otherwise("North America")


def pnl_by_desk(trade_pnl_rows: DataFrame) -> DataFrame:
    """Daily desk mart per desk, ticker and sell date, with a cumulative P&L per desk and ticker."""
    key = ["desk", "ticker", F.col("sell_date").alias("trade_date")]
    # Counted apart: beside the sums, every distinct id would carry all of them through the shuffle.
    ids = (trade_pnl_rows.select(*key, "buy_trade_id").distinct()
           .groupBy(*[F.col(c).alias(f"id_{c}") for c in ("desk", "ticker", "trade_date")]).agg(F.count("buy_trade_id").alias("total_trades")))
    daily = (trade_pnl_rows
             .groupBy(*key, region_of(F.col("ticker")).alias("region"))
             .agg(F.sum("quantity").alias("total_quantity"),
                  F.sum("pnl_usd").alias("total_pnl_usd"),
                  F.avg("quantity").alias("avg_trade_size"),
                  F.avg("pnl_usd").alias("avg_pnl_usd"),
                  F.avg("vs_open_performance_pct").alias("avg_vs_open_performance_pct"),
                  F.avg("vs_close_performance_pct").alias("avg_vs_close_performance_pct"),
                  F.avg("market_daily_performance_pct").alias("avg_market_performance_pct"),
                  F.avg("relative_performance_pct").alias("avg_relative_performance_pct"),
                  F.count_if(F.col("price_performance") == BEST_PRICE).alias("best_price_trades"),
                  F.count_if(F.col("price_performance") == WORST_PRICE).alias("worst_price_trades"),
                  F.count_if(F.col("price_performance") == MIDDLE_PRICE).alias("middle_price_trades")))
    daily = daily.join(ids, reduce(and_, [F.col(c).eqNullSafe(F.col(f"id_{c}")) for c in ("desk", "ticker", "trade_date")]))
    return running_total(daily, ["desk", "ticker"], "trade_date", "total_pnl_usd",
                         "cumulative_pnl_usd").select(*DESK_MART_COLUMNS)


def pnl_vs_target(desk_mart: DataFrame, weights: DataFrame) -> DataFrame:
    """Per date, desk and region: P&L, its share of the day's total, and the gap to the desk's target.

    The day's total includes desks without a target; only then are the groups matched
    to the (small, size-checked) target table.
    """
    grouped = (desk_mart.groupBy("trade_date", "desk", "region")
               .agg(F.sum("total_pnl_usd").alias("portfolio_value_usd"),
                    F.avg("avg_vs_open_performance_pct").alias("portfolio_vs_open_performance"),
                    F.avg("avg_vs_close_performance_pct").alias("portfolio_vs_close_performance"),
                    F.avg("avg_market_performance_pct").alias("portfolio_market_performance"),
                    F.avg("avg_relative_performance_pct").alias("portfolio_relative_performance"),
                    F.sum("best_price_trades").alias("total_best_price_trades"),
                    F.sum("worst_price_trades").alias("total_worst_price_trades"),
                    F.sum("middle_price_trades").alias("total_middle_price_trades")))
    with_total = grouped.withColumn("total_portfolio_value_usd",
                                    F.sum("portfolio_value_usd").over(Window.partitionBy("trade_date")))
    targets = weights.select(F.col("desk").alias("w_desk"), F.col("region").alias("w_region"), "target_allocation")
    joined = with_total.join(targets, (F.col("desk") == F.col("w_desk")) & (F.col("region") == F.col("w_region")))
    actual = F.try_divide(F.col("portfolio_value_usd"), F.col("total_portfolio_value_usd"))
    return (joined.withColumn("actual_allocation", actual)
            .withColumn("allocation_variance", F.col("actual_allocation") - F.col("target_allocation"))
            .withColumn("allocation_status",
                        F.when(F.col("actual_allocation") > F.col("target_allocation"), "Overweight")
                        .when(F.col("actual_allocation") < F.col("target_allocation"), "Underweight")
                        .otherwise("On Target"))
            .select(*TARGET_MART_COLUMNS))


# ---------------------------------------------------------------- reports

def pnl_ranking(desk_mart: DataFrame) -> DataFrame:
    """Sum of the cumulative P&L column per desk and ticker (a sum of running totals), highest first."""
    return (desk_mart.groupBy("desk", "ticker").agg(F.sum("cumulative_pnl_usd").alias("total_pnl"))
            .orderBy(F.col("total_pnl").desc_nulls_first(), "desk", "ticker"))


def daily_pnl(desk_mart: DataFrame) -> DataFrame:
    """Total P&L per sell date across desks."""
    return (desk_mart.groupBy("trade_date").agg(F.sum("total_pnl_usd").alias("daily_pnl"))
            .orderBy("trade_date"))


def pnl_vs_market(desk_mart: DataFrame) -> DataFrame:
    """Per date: unweighted means of mean P&L, market move and relative execution performance."""
    return (desk_mart.groupBy("trade_date")
            .agg(F.avg("avg_pnl_usd").alias("avg_pnl"), F.avg("avg_market_performance_pct").alias("market_pct"),
                 F.avg("avg_relative_performance_pct").alias("relative_pct"))
            .orderBy("trade_date"))


def trades_by_region(desk_mart: DataFrame) -> DataFrame:
    """Number of desk-mart rows per region (the desk's report labels these as trades)."""
    return desk_mart.groupBy("region").agg(F.count(F.lit(1)).alias("total_trades"))


def best_worst_executions(desk_mart: DataFrame) -> DataFrame:
    """Best-price and worst-price execution counts per ticker, most best first."""
    return (desk_mart.groupBy("ticker")
            .agg(F.sum("best_price_trades").alias("best"), F.sum("worst_price_trades").alias("worst"))
            .orderBy(F.col("best").desc_nulls_last(), "ticker"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a model."""
    return df.limit(n)


# ---------------------------------------------------------------- jobs over a tables folder

def _inputs(spark: SparkSession, tables_dir: str):
    trades = stage_trades(read_table(spark, tables_dir, "trade_book"))
    prices = stage_stock_prices(read_table(spark, tables_dir, "stock_quotes"))
    rates = stage_fx_rates(read_table(spark, tables_dir, "fx_quotes"))
    return trades, prices, rates


def trade_pnl_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades, prices, rates = _inputs(spark, tables_dir)
    return trade_pnl(equity_trade_pnl(trades, prices), fx_trade_pnl(trades, rates))


def desk_mart_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The desk mart straight from the tables, without shuffling the (pair, leg) rows."""
    from .desk_mart import pnl_by_desk_direct
    trades, prices, rates = _inputs(spark, tables_dir)
    return pnl_by_desk_direct(trades, prices, rates)


def stage_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, stage_trades(read_table(spark, tables_dir, "trade_book")), "trading", "stg_trades")


def stage_stock_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, stage_stock_prices(read_table(spark, tables_dir, "stock_quotes")), "trading", "stg_stock_prices")


def stage_fx_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, stage_fx_rates(read_table(spark, tables_dir, "fx_quotes")), "trading", "stg_fx_rates")


def stage_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, stage_weights(read_table(spark, tables_dir, "desk_targets")), "trading", "stg_weights")


def match_equity_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_equity_trades(stage_trades(read_table(spark, tables_dir, "trade_book")))


def match_fx_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades, _, rates = _inputs(spark, tables_dir)
    return match_fx_trades(trades, rates)


def execution_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades, prices, _ = _inputs(spark, tables_dir)
    return execution_quality(trades, prices)


def equity_trade_pnl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades, prices, _ = _inputs(spark, tables_dir)
    return stored(spark, equity_trade_pnl(trades, prices), "trading", "equity_trade_pnl")


def fx_trade_pnl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trades, _, rates = _inputs(spark, tables_dir)
    return stored(spark, fx_trade_pnl(trades, rates), "trading", "fx_trade_pnl")


def trade_pnl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, trade_pnl_from_tables(spark, tables_dir), "trading", "trade_pnl")


def pnl_by_desk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, desk_mart_from_tables(spark, tables_dir), "trading", "pnl_by_desk")


def pnl_vs_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    weights = stage_weights(read_table(spark, tables_dir, "desk_targets"))
    return stored(spark, pnl_vs_target(desk_mart_from_tables(spark, tables_dir), weights), "trading", "pnl_vs_target")


def pnl_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pnl_ranking(desk_mart_from_tables(spark, tables_dir))


def daily_pnl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_pnl(desk_mart_from_tables(spark, tables_dir))


def pnl_vs_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pnl_vs_market(desk_mart_from_tables(spark, tables_dir))


def trades_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades_by_region(desk_mart_from_tables(spark, tables_dir))


def best_worst_executions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_worst_executions(desk_mart_from_tables(spark, tables_dir))


def trade_pnl_preview_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return preview(trade_pnl_from_tables(spark, tables_dir), n)
