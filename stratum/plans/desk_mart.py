"""The daily desk mart from sums kept per trade, to which later trades are added.

The mart sums over the trade P&L rows, one row per (pair, leg) where a leg is a quoted
trade row carrying one of the pair's ids.  Those rows grow with buys times sells per
ticker and trader.  Their sums follow from one row per trade:

* every trade carries the sums of its id's legs (:func:`trade_sums`).  Nearly all ids have one
  trade and one quote, so these are the trade's own scores; only the others are looked up by id;
* in date order, a sell adds the legs of all buys so far, and its own legs once per buy.  Its
  P&L is its price times the quantity bought so far, less what that cost.  So running sums over
  each trader's and ticker's trades replace the pairs;
* legs on another ticker than their trade's, as amendments leave them, form groups of their own
  beside copies of the trades that they pair with;
* a pair of trades with one id has that id's legs once, not twice, so they are taken off again;
* an id counts once per mart row, from its first buy on.  The few ids that several traders or
  tickers share are counted apart.

When trades arrive, late or not, only the trades that carry their ids are read again, and the
mart's rows are computed anew for the tickers that they touch (:class:`PnlMarts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from ..operators.relational import union_all
from ..operators.windows import running_total
from ..session import read_table, stored
from ..sources.tables import BucketedTable, VersionedTable, conform_to
from . import trading as T

_PCTS = [("vs_open_performance_pct", "avg_vs_open_performance_pct"),
         ("vs_close_performance_pct", "avg_vs_close_performance_pct"),
         ("market_daily_performance_pct", "avg_market_performance_pct"),
         ("relative_performance_pct", "avg_relative_performance_pct")]
_LABELS = [(T.BEST_PRICE, "best_price_trades"), (T.WORST_PRICE, "worst_price_trades"),
           (T.MIDDLE_PRICE, "middle_price_trades")]
_SUMS = ["n", "q_sum", "q_cnt", *[f"{c}_{kind}" for kind in ("sum", "cnt") for c, _ in _PCTS], *[name for _, name in _LABELS]]
TASK_TRADES = 500_000
_GROUP = ["desk", "trader_name", "ticker"]
_DAY = [*_GROUP, "trade_date"]
_BOUGHT = ["buys", "priced", "quantity", "cost"]
_SOLD = ["sells", "sell_priced", "sell_price"]
# What buys of a sell's own id add up to, the sell's date included.
_SAME = {"same_buys": LongType(), "same_priced": LongType(), "same_quantity": DoubleType(), "same_cost": DoubleType()}
_LEG_GROUP = [*_GROUP, "leg_ticker"]
_TRADE = ["trade_id", *_DAY, "trade_type", "quantity", "price"]
SUM_SCHEMA = StructType([
    *[f for f in T.TRADE_SCHEMA if f.name != "notes"], StructField("first", BooleanType()), StructField("shared", BooleanType()),
    *[StructField(c, kind) for c, kind in _SAME.items()], StructField("leg_ticker", StringType()), StructField("own", LongType()),
    *[StructField(c, DoubleType() if c.endswith("pct_sum") else LongType()) for c in _SUMS]])


def _total(value: Column | str, name: str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).alias(name)


def price_levels(stock_prices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """A typical price per ticker.  Sums take prices against it, so that no large numbers cancel; any level is right."""
    return union_all(stock_prices.select("ticker", F.col("close_price").alias("price")),
                     fx_rates.select(F.col("currency_pair_name").alias("ticker"), F.col("close_rate").alias("price"))
                     ).where(~F.isnan("price")).groupBy("ticker").agg(F.avg("price").alias("level"))


def _matched_trades(trades: DataFrame) -> DataFrame:
    """Buys and sells that can be part of a pair."""
    return trades.where(F.col("desk").isin(T.EQUITY_DESK, T.FX_DESK) & F.col("trade_type").isin("BUY", "SELL")
                        & F.col("ticker").isNotNull() & F.col("trader_name").isNotNull() & F.col("trade_date").isNotNull())


def _side_sums() -> list[Column]:
    buy, sell = F.col("trade_type") == "BUY", F.col("trade_type") == "SELL"
    quantity = F.when(buy & F.col("price").isNotNull(), F.col("quantity").cast("double"))
    return [F.count_if(buy).alias("buys"), F.count(quantity).alias("priced"), _total(quantity, "quantity"),
            _total(quantity * F.col("price"), "cost"), F.count_if(sell).alias("sells"),
            F.count(F.when(sell, F.col("price"))).alias("sell_priced"), _total(F.when(sell, F.col("price")), "sell_price")]


def _against_level(trades: DataFrame, levels: DataFrame) -> DataFrame:
    # One row per ticker: small beside the trades, which then stay where they are.
    return trades.join(F.broadcast(levels), "ticker", "left").withColumn("price", F.col("price") - F.coalesce("level", F.lit(0.0))).drop("level")


def _pairing_days() -> Column:
    """Equity buys pair with all later sells, currency buys with those of their day."""
    return F.when(F.col("desk") == T.FX_DESK, F.col("trade_date"))


def _with_bars(trades: DataFrame, stock_prices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Trades of both desks with their day's bar; ``plain`` ones are alone with their id and have one bar at most."""
    bar = lambda desk, ticker, kind: [F.lit(desk).alias("desk"), F.col(ticker).alias("ticker"), F.col("run_date").alias("trade_date"),
                                      F.col(f"open_{kind}").alias("day_open"), F.col(f"close_{kind}").alias("day_close")]
    bars = union_all(stock_prices.select(*bar(T.EQUITY_DESK, "ticker", "price")), fx_rates.select(*bar(T.FX_DESK, "currency_pair_name", "rate")))
    bars = bars.groupBy("desk", "ticker", "trade_date").agg(F.count(F.lit(1)).alias("bars"), *[F.first(c).alias(c) for c in ("day_open", "day_close")])
    known = trades.where(F.col("desk").isin(T.EQUITY_DESK, T.FX_DESK)).select(*_TRADE).join(bars, ["desk", "ticker", "trade_date"], "left")
    alone = F.count(F.lit(1)).over(Window.partitionBy("trade_id", "desk")) == 1
    return known.withColumn("plain", alone & F.col("trade_id").isNotNull() & (F.coalesce("bars", F.lit(0)) <= 1))


def _plain_sums(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Trades whose only leg is their own row."""
    scored = _matched_trades(rows).select(*_TRADE, F.col("bars").isNotNull().alias("own_leg"), *[score.alias(name) for name, score in T.execution_scores("price").items()])
    if_leg = lambda condition: (F.col("own_leg") & F.coalesce(condition, F.lit(False))).cast("long")
    return _against_level(scored, levels).select(
        *_TRADE, (F.col("trade_type") == "BUY").alias("first"), F.lit(False).alias("shared"), *[F.lit(0).alias(c) for c in _SAME],
        F.col("ticker").alias("leg_ticker"), F.lit(1).alias("own"), if_leg(F.lit(True)).alias("n"),
        F.when(F.col("own_leg"), F.col("quantity")).alias("q_sum"), if_leg(F.col("quantity").isNotNull()).alias("q_cnt"),
        *[F.col(c).alias(f"{c}_sum") for c, _ in _PCTS], *[if_leg(F.col(c).isNotNull()).alias(f"{c}_cnt") for c, _ in _PCTS],
        *[if_leg(F.col("price_performance") == label).alias(name) for label, name in _LABELS])


def _looked_up_sums(rows: DataFrame, stock_prices: DataFrame, fx_rates: DataFrame, levels: DataFrame) -> DataFrame:
    """Trades whose legs are found by their id: those that share it, or that have several bars."""
    trades = rows.withColumn("notes", F.lit(None).cast("string"))
    legs = union_all(T.execution_quality(trades, stock_prices), T.fx_execution_quality(trades, fx_rates))
    legs = legs.groupBy("trade_id", "desk", F.col("ticker").alias("leg_ticker")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q_sum"), F.count("quantity").alias("q_cnt"),
        *[F.sum(c).alias(f"{c}_sum") for c, _ in _PCTS], *[F.count(c).alias(f"{c}_cnt") for c, _ in _PCTS],
        *[F.count_if(F.col("price_performance") == label).alias(name) for label, name in _LABELS])
    buy, named = F.col("trade_type") == "BUY", F.col("trade_id").isNotNull()
    same_id = Window.partitionBy("trade_id", "desk")
    so_far = (Window.partitionBy("trade_id", *_GROUP, _pairing_days()).orderBy("trade_date", "trade_type")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    quantity = F.when(buy & F.col("price").isNotNull(), F.col("quantity").cast("double"))
    buyer = F.when(buy, F.struct("trader_name", "ticker"))
    bought = zip(_SAME, [F.count(F.when(buy, 1)), F.count(quantity), F.sum(quantity), F.sum(quantity * F.col("price"))])
    own = _against_level(_matched_trades(rows), levels).select(*_TRADE).withColumns({
        "shared": named & F.coalesce(F.min(buyer).over(same_id) != F.max(buyer).over(same_id), F.lit(False)),
        **{c: F.when(named, F.coalesce(total.over(so_far), F.lit(0))).otherwise(0) for c, total in bought}})
    own = own.withColumn("first", named & buy & (F.col("same_buys") == 1))
    on_own = own.withColumn("leg_ticker", F.col("ticker")).join(legs, ["trade_id", "desk", "leg_ticker"], "left").withColumn("own", F.lit(1))
    return union_all(on_own, own.join(legs, ["trade_id", "desk"]).where("leg_ticker != ticker").withColumn("own", F.lit(0)))


def trade_sums(trades: DataFrame, stock_prices: DataFrame, fx_rates: DataFrame, levels: DataFrame) -> DataFrame:
    """One row per matched trade of ``trades``, which must hold all trades of each id, with the sums of its id's legs.

    Legs on other tickers than the trade's have rows of their own, with ``own`` 0.  ``first``
    marks the buy from which on an id counts, ``shared`` ids with buys of several traders or tickers.
    """
    rows = stored(trades.sparkSession, _with_bars(trades, stock_prices, fx_rates), "desk_mart", "trades")
    sums = union_all(*[conform_to(part, SUM_SCHEMA) for part in (
        _plain_sums(rows.where("plain"), levels),
        _looked_up_sums(rows.where("not plain").select(*_TRADE), stock_prices, fx_rates, levels))])
    return sums.fillna(0, _SUMS)


def merge_sums(*sums: DataFrame) -> DataFrame:
    """Sums of different trades together; each trade keeps its own row, so nothing has to be added up."""
    return union_all(*sums)


def _day_rates(fx_rates: DataFrame) -> DataFrame:
    """Per currency pair and day: rates on file, those with a value, and their sum; a pair of trades counts once for each."""
    return fx_rates.groupBy(F.lit(T.FX_DESK).alias("desk"), F.col("currency_pair_name").alias("ticker"),
                            F.col("run_date").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("rate_rows"), F.count("close_rate").alias("rates"), _total("close_rate", "rate"))


def _converted(sales: DataFrame, day_rates: DataFrame) -> DataFrame:
    """Equity rows as they are, currency rows with the rates of their day; those without any go."""
    one = {"rate_rows": F.lit(1), "rates": F.lit(1), "rate": F.lit(1.0)}
    return (sales.join(day_rates, ["desk", "ticker", "trade_date"], "left")
            .withColumns({name: F.when(F.col("desk") == T.EQUITY_DESK, value).otherwise(F.col(name)) for name, value in one.items()})
            .where(F.col("rate_rows").isNotNull()))


def _so_far(columns: list[str], *keys: str) -> dict[str, Column]:
    """Sums up to each date; currency trades count on their own day only."""
    days = Window.partitionBy(*_GROUP, *keys).orderBy("trade_date")
    return {c: F.when(F.col("desk") == T.FX_DESK, F.col(c)).otherwise(F.sum(c).over(days)) for c in columns}


def _sell_days(sums: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Sell dates with pairs: all buys so far, and the day's sells."""
    days = sums.select(*_DAY, *_BOUGHT, "ids", *_SOLD).withColumns(_so_far([*_BOUGHT, "ids"]))
    return _converted(days.where((F.col("sells") > 0) & (F.col("buys") > 0)), _day_rates(fx_rates))


def _leg_groups(sums: DataFrame) -> DataFrame:
    """The sums, and for legs on another ticker than their trade's the trades that they pair with, without legs."""
    elsewhere = stored(sums.sparkSession, sums.where("own = 0").select(*_LEG_GROUP).distinct(), "desk_mart", "elsewhere")
    copies = sums.where("own = 1").drop("leg_ticker", *_SUMS).join(elsewhere, _GROUP)
    return sums.unionByName(copies.withColumns({c: F.lit(0).cast(SUM_SCHEMA[c].dataType) for c in _SUMS}))


def _sells_with_buys(rows: DataFrame) -> DataFrame:
    """Each sell with the sums over its P&L rows."""
    c = F.col
    buy = c("trade_type") == "BUY"
    # In a group and date, buys come first, then sells with legs.  Dealt and sorted before the rows widen.
    sorted_ = (rows.withColumns({"span": _pairing_days(), "place": F.when(buy, 0).when(c("n") > 0, 1).otherwise(2)})
               .repartition(*_LEG_GROUP).sortWithinPartitions(*_LEG_GROUP, "span", "trade_date", "place"))
    priced = c("price").isNotNull() & (~buy | c("quantity").isNotNull())
    valued = sorted_.withColumns({"priced": priced.cast("long"), "price": F.when(priced, c("price")).otherwise(0.0),
                                  "quantity": F.when(buy & priced, c("quantity").cast("double")).otherwise(0.0)})
    counts = buy & c("first") & ~c("shared")
    bought = {"buys": c("own"), "buys_priced": c("own") * c("priced"), "bought": c("own") * c("quantity"), "cost": c("own") * c("quantity") * c("price"),
              "legs_priced": c("n") * c("priced"), "legs_bought": c("n") * c("quantity"), "legs_cost": c("n") * c("quantity") * c("price"),
              **{f"buy_{name}": c(name) for name in _SUMS}}
    wide = valued.withColumns({**{name: F.when(buy, value).otherwise(0) for name, value in bought.items()},
                               "ids": F.when(counts, c("own")).otherwise(0), "leg_ids": F.when(counts & (c("n") > 0), 1).otherwise(0)})
    order = Window.partitionBy(*_LEG_GROUP, "span").orderBy("trade_date", "place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sells = wide.select(*_LEG_GROUP, "trade_date", "place", "own", "priced", "price", *_SAME, *_SUMS,
                        F.lag("trade_date").over(order).alias("last_date"), F.lag("place").over(order).alias("last_place"),
                        *[F.sum(name).over(so_far).alias(name) for name in (*bought, "ids", "leg_ids")]).where("place > 0")
    own, n = c("own") == 1, c("n")
    pnl = (F.when(own, c("price") * c("legs_bought") - c("priced") * c("legs_cost")).otherwise(0.0)
           + F.when(n > 0, n * (c("price") * (c("bought") - c("same_quantity")) - c("priced") * (c("cost") - c("same_cost")))).otherwise(0.0))
    # A quoted sell brings all buys of its trader and ticker into the mart row, those with legs among them.
    same_day = (c("last_place") > 0) & (c("last_date") == c("trade_date"))
    return sells.select(
        *_LEG_GROUP, "trade_date", pnl.alias("pnl_sum"), (c("priced") * (c("own") * c("legs_priced") + n * (c("buys_priced") - c("same_priced")))).alias("pnl_cnt"),
        F.when(same_day, 0).when(c("place") == 1, c("ids")).otherwise(c("leg_ids")).alias("total_trades"),
        *[(F.when(own, c(f"buy_{name}")).otherwise(0) + F.when(n > 0, (c("buys") - c("same_buys")) * c(name)).otherwise(0)).alias(name) for name in _SUMS])


def _shared_trades(rows: DataFrame, day_rates: DataFrame) -> DataFrame:
    """Per mart row, the bought ids that several traders or tickers share."""
    c = F.col
    buys = rows.where("shared and first").select(*_LEG_GROUP, c("trade_date").alias("first_day"), "trade_id", "own", "n")
    sells = rows.where("trade_type = 'SELL'").join(buys.select(*_GROUP).distinct(), _GROUP, "left_semi")
    sells = sells.groupBy(*_LEG_GROUP, "trade_date").agg(F.max(c("n") > 0).alias("quoted"))
    in_time = F.when(c("desk") == T.FX_DESK, c("first_day") == c("trade_date")).otherwise(c("first_day") <= c("trade_date"))
    counted = buys.join(sells, _LEG_GROUP).where(in_time & ((c("n") > 0) | (c("quoted") & (c("own") == 1))))
    return _converted(counted, day_rates).groupBy("desk", "leg_ticker", "trade_date").agg(F.count_distinct("trade_id").alias("shared_trades"))


def mart_from_sums(sums: DataFrame, fx_rates: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The desk mart from stored sums of trades, whole or for the desks and tickers in ``keys``."""
    rows, day_rates = _leg_groups(sums), _day_rates(fx_rates)
    if keys is not None:
        rows = rows.join(keys.withColumnRenamed("ticker", "leg_ticker"), ["desk", "leg_ticker"], "left_semi")
    totals = ["total_trades", "pnl_sum", "pnl_cnt", *_SUMS]
    days = _sells_with_buys(rows).groupBy("desk", "ticker", "leg_ticker", "trade_date").agg(*[F.sum(name).alias(name) for name in totals])
    times = {"total_trades": F.lit(1), "pnl_sum": F.col("rate"), "pnl_cnt": F.col("rates")}
    mart = _converted(days, day_rates).groupBy("desk", "leg_ticker", "trade_date").agg(
        *[F.sum(F.col(name) * times.get(name, F.col("rate_rows"))).alias(name) for name in totals]).where("n > 0")
    if sums.where("shared").isEmpty():
        mart = mart.withColumn("shared_trades", F.lit(0))
    else:
        mart = mart.join(_shared_trades(rows, day_rates), ["desk", "leg_ticker", "trade_date"], "left")
    mean = lambda total, count: F.when(F.col(count) > 0, F.col(total) / F.col(count))
    out = mart.select(
        "desk", F.col("leg_ticker").alias("ticker"), "trade_date",
        T.region_of(F.col("leg_ticker")).alias("region"), (F.coalesce("total_trades", F.lit(0)) + F.coalesce("shared_trades", F.lit(0))).alias("total_trades"),
        F.when(F.col("q_cnt") > 0, F.col("q_sum")).alias("total_quantity"),
        F.when(F.col("pnl_cnt") > 0, F.col("pnl_sum")).alias("total_pnl_usd"),
        mean("q_sum", "q_cnt").alias("avg_trade_size"), mean("pnl_sum", "pnl_cnt").alias("avg_pnl_usd"),
        *[mean(f"{c}_sum", f"{c}_cnt").alias(name) for c, name in _PCTS], *[F.coalesce(name, F.lit(0)).alias(name) for _, name in _LABELS])
    return running_total(out, ["desk", "ticker"], "trade_date", "total_pnl_usd",
                         "cumulative_pnl_usd").select(*T.DESK_MART_COLUMNS)


def pnl_by_desk_direct(trades: DataFrame, stock_prices: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """The desk mart over all pairs of ``trades``."""
    sums = trade_sums(trades, stock_prices, fx_rates, price_levels(stock_prices, fx_rates))
    return mart_from_sums(stored(trades.sparkSession, sums, "desk_mart", "sums"), fx_rates)


class PnlMarts:
    """Stored desk and allocation marts that follow a growing trade book.

    The folder holds the trades as they came, the sums kept for each of them, and both marts.
    Each batch of trades, late ones and amendments among them, adds its sums and replaces those
    of ids seen before; the desk mart's rows are computed again, from the sums, only for the
    tickers that it touches, and the allocation mart's only for the dates whose desk rows differ.
    Applying a batch again under its number gives the same tables.
    """

    def __init__(self, spark: SparkSession, root: str, stock_prices: DataFrame, fx_rates: DataFrame, weights: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.prices, self.rates, self.weights = stock_prices, fx_rates, weights
        levels = VersionedTable(spark, f"{self.root}/price_levels")
        if levels.latest() is None:  # sums that are added up later must be taken against the same levels
            levels.write(price_levels(stock_prices, fx_rates), 0)
        self.levels = levels.read()
        self.trades = VersionedTable(spark, f"{self.root}/trades")
        nothing = spark.createDataFrame([], T.TRADE_SCHEMA)
        desk = T.pnl_by_desk(T.trade_pnl(T.equity_trade_pnl(nothing, stock_prices), T.fx_trade_pnl(nothing, fx_rates)))
        self.sums = BucketedTable(spark, f"{self.root}/trade_sums", ["desk", "ticker"], SUM_SCHEMA)
        self.desk = BucketedTable(spark, f"{self.root}/pnl_by_desk", ["desk", "ticker"], desk.schema)
        self.target = VersionedTable(spark, f"{self.root}/pnl_vs_target")
        self.target_schema = T.pnl_vs_target(desk, weights).schema

    def apply(self, trade_book: DataFrame, version: int) -> None:
        """Add trades as ``version``, a number above those of the batches before."""
        self.trades.write(T.stage_trades(trade_book), version)
        added = self.trades.read(version)
        ids = added.select("trade_id").distinct()
        # Ids mostly rise with time, so their range leaves most of the stored trades unread.
        low, high = added.agg(F.min("trade_id"), F.max("trade_id")).first()
        earlier = self.trades.read_upto(version - 1, T.TRADE_SCHEMA)
        earlier = stored(self.spark, earlier.where(F.col("trade_id").between(low, high)).join(ids, "trade_id", "left_semi").select(*T.TRADE_SCHEMA.names),
                         "desk_mart", "earlier")
        change = stored(self.spark, trade_sums(earlier.unionByName(added), self.prices, self.rates, self.levels), "desk_mart", "change")
        touched = self.sums.touched(change)
        before = []
        if self.sums.parts(version - 1):  # ids seen before have their sums in the change
            before = [self.sums.read(version - 1, touched).join(earlier.select("trade_id").distinct(), "trade_id", "left_anti").select(*SUM_SCHEMA.names)]
        self.sums.write(merge_sums(*before, change), touched, version)
        self._refresh_marts(change, version)

    def _refresh_marts(self, change: DataFrame, version: int) -> None:
        # A changed trade pairs with others of its trader and ticker, so it alters all mart rows that their legs are in.
        elsewhere = stored(self.spark, self.sums.read(version).where("own = 0").select(*_LEG_GROUP).distinct(), "desk_mart", "elsewhere")
        paired = elsewhere.join(change.select(*_GROUP).distinct(), _GROUP, "left_semi")
        keys = stored(self.spark, union_all(change.select("desk", "ticker"), paired.select("desk", F.col("leg_ticker").alias("ticker"))).distinct(),
                      "desk_mart", "keys")
        foreign = elsewhere.join(keys.withColumnRenamed("ticker", "leg_ticker"), ["desk", "leg_ticker"], "left_semi")
        mart_parts = self.desk.touched(keys)
        parts = self.sums.read(version, sorted({*self.sums.touched(keys), *self.sums.touched(foreign)}))
        rebuilt = mart_from_sums(parts, self.rates, keys)
        old = self.desk.read(version - 1, mart_parts)
        self.desk.write(old.join(keys, ["desk", "ticker"], "left_anti").select(*old.columns).unionByName(rebuilt), mart_parts, version)

        daily = [c for c in old.columns if c != "cumulative_pnl_usd"]
        new = self.desk.read(version, mart_parts).select(*daily)
        dates = stored(self.spark, new.exceptAll(old.select(*daily)).union(old.select(*daily).exceptAll(new)).select("trade_date").distinct(),
                       "desk_mart", "dates")
        rows = T.pnl_vs_target(self.desk.read(version).join(dates, "trade_date", "left_semi"), self.weights)
        kept = self.target.read_before(version, self.target_schema).join(dates, "trade_date", "left_anti")
        self.target.write(kept.select(*T.TARGET_MART_COLUMNS).unionByName(rows), version)

    def desk_mart(self) -> DataFrame:
        return self.desk.read()

    def target_mart(self) -> DataFrame:
        return self.target.read(schema=self.target_schema)


def trader_pnl(trades: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """P&L per desk and trader over all matched pairs, each counted once, from daily sums."""
    own = _matched_trades(trades)
    levels = own.groupBy("ticker").agg(F.avg(F.nanvl("price", F.lit(None).cast("double"))).alias("level"))
    # Files hold many trades in few bytes, and nearly every trade has a day of its own: dealt first, no task sums up a whole file's.
    tasks = max(int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions")), own.count() // TASK_TRADES + 1)
    dealt = _against_level(own, levels).select(*_DAY, "trade_type", "quantity", "price").repartition(tasks, *_GROUP)
    daily = dealt.groupBy(*_DAY).agg(*_side_sums())
    days = _sell_days(daily.withColumn("ids", F.lit(0)), fx_rates)
    c = F.col
    pnl = (c("sell_price") * c("quantity") - c("sell_priced") * c("cost")) * c("rate")
    return days.groupBy("desk", "trader_name").agg(
        F.sum(c("buys") * c("sells") * c("rate_rows")).alias("matched_pairs"),
        F.when(F.sum(c("sell_priced") * c("priced") * c("rates")) > 0, F.sum(pnl)).alias("total_pnl_usd"))


def trader_pnl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trader_pnl(T.stage_trades(read_table(spark, tables_dir, "trade_book")),
                      T.stage_fx_rates(read_table(spark, tables_dir, "fx_quotes")))
