import random
from datetime import date, timedelta

import pytest

from stratum.plans import reference_sql
from stratum.plans import trading as T

from .compare import assert_same_rows
from .conftest import duck

QUOTES = "run_date date, ticker string, open double, high double, low double, close double, volume long"
RATES = "run_date date, currency_pair_name string, open double, high double, low double, close double"


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_pnl_by_desk_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    got = T.pnl_by_desk_job(spark, tables)
    exp = duck(tables).execute(reference_sql("pnl_by_desk")).fetchall()
    assert got.columns == T.DESK_MART_COLUMNS
    assert_same_rows(got, exp, rel=1e-6)


def test_split_groups_give_the_same_pairs(spark, odd_dir):
    from stratum.session import read_table
    trades = T.stage_trades(read_table(spark, odd_dir, "trade_book"))
    exp = duck(odd_dir).execute(reference_sql("match_equity_trades")).fetchall()
    assert_same_rows(T.match_equity_trades(trades, group_buys=3), exp, rel=1e-9)


def test_trade_pnl_matches_sql(spark, sf_dir):
    got = T.trade_pnl_job(spark, sf_dir)
    exp = duck(sf_dir).execute(reference_sql("trade_pnl")).fetchall()
    assert got.columns == T.TRADE_PNL_COLUMNS
    assert_same_rows(got, exp, rel=1e-6)


def test_incremental_allocation_equals_rebuild(spark, odd_dir):
    from stratum.plans import trading_runs as R
    got = R.pnl_vs_target_incremental_job(spark, odd_dir)
    assert_same_rows(got, [tuple(r) for r in T.pnl_vs_target_job(spark, odd_dir).collect()], rel=1e-9)


def test_incremental_refresh_equals_rebuild(spark, odd_dir):
    from stratum.plans import trading_runs as R
    got = R.pnl_by_desk_incremental_job(spark, odd_dir)
    full = T.pnl_by_desk_job(spark, odd_dir)
    assert_same_rows(got, [tuple(r) for r in full.collect()], rel=1e-9)


def test_source_tests_and_checks(spark, odd_dir):
    from stratum.plans import trading_runs as R
    con = duck(odd_dir)
    rows = {(r.source_table, r.column_name, r.test): r.failures for r in R.trade_source_tests_job(spark, odd_dir).collect()}
    assert len(rows) == 10
    assert rows[("trade_book", "trade_id", "unique")] == con.execute(
        "select count(*) from (select trade_id from trade_book where trade_id is not null group by 1 having count(*) > 1)").fetchone()[0]
    assert rows[("stock_quotes", "ticker", "not_null")] == con.execute(
        "select count(*) from stock_quotes where ticker is null").fetchone()[0]
    reach = {r.ticker: r for r in R.ticker_trader_reach_approx_job(spark, odd_dir).collect()}
    exact = con.execute("select ticker, count(*), count(distinct trader_name) from trade_book where ticker is not null group by 1").fetchall()
    assert len(reach) == len(exact)
    for ticker, n, d in exact:
        assert reach[ticker].n_trades == n
        assert abs(reach[ticker].approx_traders - d) <= 0.05 * d


def test_full_refresh_is_repeatable(spark, sf_dir):
    from stratum.plans import trading_runs as R
    first = R.trading_pnl_refresh_job(spark, sf_dir)
    exp = T.pnl_vs_target_job(spark, sf_dir)
    assert first.columns == T.TARGET_MART_COLUMNS
    assert_same_rows(first, [tuple(r) for r in exp.collect()], rel=1e-9)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_direct_desk_mart_equals_row_based(spark, request, which):
    from stratum.plans.desk_mart import pnl_by_desk_direct
    tables = request.getfixturevalue(which)
    trades, prices, rates = T._inputs(spark, tables)
    got = pnl_by_desk_direct(trades, prices, rates)
    exp = T.pnl_by_desk(T.trade_pnl(T.equity_trade_pnl(trades, prices), T.fx_trade_pnl(trades, rates)))
    assert got.schema == exp.schema
    assert_same_rows(got, [tuple(r) for r in exp.collect()], rel=1e-9)


def test_direct_desk_mart_edge_cases(spark):
    from stratum.plans.desk_mart import pnl_by_desk_direct
    schema = ("trade_id long, trade_date date, trader_name string, desk string, ticker string, quantity long, "
              "price double, trade_type string, notes string")
    d1, d2 = date(2024, 3, 1), date(2024, 3, 4)
    rows = [(1, d1, "Eden", "Equity Desk", "AAA", 10, 10.0, "BUY", None),
            (1, d1, "Eden", "Equity Desk", "BBB", 20, 11.0, "BUY", None),     # id reused on another ticker
            (2, d2, "Eden", "Equity Desk", "AAA", None, 12.0, "SELL", None),  # NULL quantity
            (3, d2, "Eden", "Equity Desk", "AAA", 5, 9.0, "BUY", None),
            (3, d2, "Eden", "Equity Desk", "AAA", 5, 9.5, "SELL", None),      # same id bought and sold
            (4, d2, "Eden", "Equity Desk", "AAA", 5, None, "SELL", None),     # NULL price
            (5, d2, "Fern", "FX Desk", "EUR/USD", 1000, 1.10, "BUY", None),
            (6, d2, "Fern", "FX Desk", "EUR/USD", 1000, 1.12, "SELL", None),
            (None, d1, "Eden", "Equity Desk", "AAA", 2, 10.0, "BUY", None),   # NULL ids name no trade
            (None, d2, "Eden", "Equity Desk", "AAA", 2, 10.0, "SELL", None),
            (7, d1, "Gale", "Equity Desk", "AAA", 4, 10.0, "BUY", None),      # id shared by two traders
            (7, d1, "Hale", "Equity Desk", "AAA", 4, 10.0, "BUY", None),
            (8, d2, "Gale", "Equity Desk", "AAA", 4, 12.0, "SELL", None),
            (9, d2, "Hale", "Equity Desk", "AAA", 4, 12.5, "SELL", None),
            (10, d1, None, "Equity Desk", "AAA", 4, 10.0, "BUY", None), (11, d2, None, "Equity Desk", "AAA", 4, 12.5, "SELL", None),
            (12, None, "Hale", "Equity Desk", "AAA", 4, 10.0, "BUY", None)]
    trades = spark.createDataFrame(rows, schema)
    q = "run_date date, ticker string, open double, high double, low double, close double, volume long"
    prices = T.stage_stock_prices(spark.createDataFrame(
        [(d1, "AAA", 10.0, 0.0, 0.0, 11.0, 1), (d2, "AAA", 11.0, 0.0, 0.0, 12.0, 1), (d2, "AAA", 11.0, 0.0, 0.0, 12.5, 1),
         (d1, "BBB", 10.0, 0.0, 0.0, 11.0, 1)], q))
    rates = T.stage_fx_rates(spark.createDataFrame([(d2, "EUR/USD", 1.1, 0.0, 0.0, 1.12)],
                                                   "run_date date, currency_pair_name string, open double, high double, low double, close double"))
    got = pnl_by_desk_direct(trades, prices, rates)
    exp = T.pnl_by_desk(T.trade_pnl(T.equity_trade_pnl(trades, prices), T.fx_trade_pnl(trades, rates)))
    assert_same_rows(got, [tuple(r) for r in exp.collect()], rel=1e-9)


def test_pairs_without_a_buy_id_stay_in_the_mart(spark):
    from stratum.plans.desk_mart import pnl_by_desk_direct, trader_pnl
    day, later = date(2024, 3, 1), date(2024, 3, 4)
    rows = [(None, day, "Eden", "Equity Desk", "AAA", 10, 10.0, "BUY", None), (2, later, "Eden", "Equity Desk", "AAA", 10, 12.0, "SELL", None),
            (3, day, None, "Equity Desk", "AAA", 10, 1.0, "BUY", None), (4, later, None, "Equity Desk", "AAA", 10, 12.0, "SELL", None),
            (5, None, "Eden", "Equity Desk", "AAA", 10, 1.0, "BUY", None)]
    trades = spark.createDataFrame(rows, T.TRADE_SCHEMA)
    prices = T.stage_stock_prices(spark.createDataFrame([(later, "AAA", 11.0, 0.0, 0.0, 12.0, 1)], QUOTES))
    rates = T.stage_fx_rates(spark.createDataFrame([], RATES))
    row = pnl_by_desk_direct(trades, prices, rates).first()
    assert (row.total_pnl_usd, row.total_trades, row.ticker) == (20.0, 0, "AAA")
    assert [tuple(r) for r in trader_pnl(trades, rates).collect()] == [("Equity Desk", "Eden", 1, 20.0)]


def test_late_trades_add_to_stored_sums(spark, tmp_path):
    """A late trade, a resent one, an amendment and an id reused elsewhere; untouched parts stay where they were."""
    from stratum.plans.desk_mart import PnlMarts
    draw, first = random.Random(4), date(2024, 3, 1)
    days = [first + timedelta(days=i) for i in range(12)]
    tickers = [f"T{chr(65 + i)}{chr(65 + i)}" for i in range(20)]
    rows = [(i, draw.choice(days), draw.choice(["Eden", "Fern"]), "Equity Desk", draw.choice(tickers), draw.randint(1, 99),
             float(draw.randint(90, 110)), draw.choice(["BUY", "SELL"]), None) for i in range(600)]
    prices = T.stage_stock_prices(spark.createDataFrame([(d, t, 99.0 + i % 3, 0.0, 0.0, 101.0, 1) for i, d in enumerate(days[:-1]) for t in tickers], QUOTES))
    rates = T.stage_fx_rates(spark.createDataFrame([], RATES))
    weights = spark.createDataFrame([("North America", "Equity Desk", 0.5)], "region string, desk string, target_allocation double")
    marts = PnlMarts(spark, str(tmp_path), prices, rates, weights)
    book = spark.createDataFrame(rows, T.TRADE_SCHEMA)
    marts.apply(book, 0)
    before = marts.sums.parts(), marts.desk.parts()
    own = next(r for r in rows if r[4] == "TAA" and r[7] == "BUY")
    other = next(r for r in rows if r[4] == "TBB" and r[7] == "BUY")
    batches = [[(1000, days[2], "Eden", "Equity Desk", "TAA", 5, 95.0, "BUY", None)], [own, (*own[:5], own[5] + 7, *own[6:])],
               [(other[0], days[1], "Fern", "Equity Desk", "TAA", 3, 101.0, "BUY", None), (1001, days[0], "Eden", "Equity Desk", "TNEW", 3, 9.0, "BUY", None)]]
    for version, batch in enumerate(batches, 1):
        late = spark.createDataFrame(batch, T.TRADE_SCHEMA)
        marts.apply(late, version)
        if version == 1:
            changed = [{b for b in old if new[b] != old[b]} for old, new in zip(before, (marts.sums.parts(), marts.desk.parts()))]
            assert [len(c) for c in changed] == [1, 1]
            marts.apply(late, version)
        book = book.union(late)
        by_pairs = T.pnl_by_desk(T.trade_pnl(T.equity_trade_pnl(book, prices), T.fx_trade_pnl(book, rates)))
        assert_same_rows(marts.desk_mart(), [tuple(r) for r in by_pairs.collect()], rel=1e-9)
        assert_same_rows(marts.target_mart(), [tuple(r) for r in T.pnl_vs_target(by_pairs, weights).collect()], rel=1e-9)


@pytest.mark.parametrize("name", ["unquoted_trades", "desk_name_variants", "late_bookings", "trader_positions",
                                  "restated_quotes", "quote_gaps"])
def test_trade_book_reports_match_sql(spark, odd_dir, name):
    from stratum.plans import trading_runs as R
    got = getattr(R, f"{name}_job")(spark, odd_dir)
    assert_same_rows(got, duck(odd_dir).execute(reference_sql(name)).fetchall())


def test_model_runs_replace_their_tables(spark, odd_dir):
    from stratum.plans import bookings as B
    from stratum.plans import trading_runs as R
    from stratum.session import read_table, work_dir
    out = work_dir(spark, "trading_rerun")
    inputs = [read_table(spark, odd_dir, t) for t in ("trade_book", "stock_quotes", "fx_quotes", "desk_targets")]
    paths = R.build_trading_models(spark, *inputs, out_dir=out)
    from stratum.sources.tables import read_stored
    counts = {name: read_stored(spark, p).count() for name, p in paths.items()}
    R.build_trading_models(spark, *inputs, out_dir=out)
    assert {name: read_stored(spark, p).count() for name, p in paths.items()} == counts
    hotel_out = work_dir(spark, "hotel_rerun")
    bookings, guests = read_table(spark, odd_dir, "hotel_bookings"), read_table(spark, odd_dir, "hotel_guests")
    hp = B.hotel_daily_refresh(spark, bookings, guests, hotel_out)
    first = {n: read_stored(spark, p).count() for n, p in hp.items()}
    B.hotel_daily_refresh(spark, bookings, guests, hotel_out)
    assert {n: read_stored(spark, p).count() for n, p in hp.items()} == first


def test_preview_is_a_sub_multiset(spark, odd_dir):
    from collections import Counter
    preview = [tuple(r) for r in T.trade_pnl_preview_job(spark, odd_dir).collect()]
    full = Counter(tuple(r) for r in T.trade_pnl_from_tables(spark, odd_dir).collect())
    assert len(preview) == min(10, sum(full.values()))
    assert not (Counter(preview) - full)


def test_pairs_are_not_shuffled(spark):
    """Legs join their trades, not the pairs, of which there are many more."""
    day = date(2024, 3, 1)
    trades = spark.createDataFrame([(1, day, "Eden", "Equity Desk", "AAA", 10, 10.0, "BUY", None)], T.TRADE_SCHEMA)
    prices = T.stage_stock_prices(spark.createDataFrame([(day, "AAA", 11.0, 0.0, 0.0, 12.0, 1)], QUOTES))
    plan = T.equity_trade_pnl(trades, prices)._jdf.queryExecution().sparkPlan()
    steps = plan.toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    pairing = [i for i, line in enumerate(steps) if "Join" in line and "buy_date" in line and "sell_date" in line]
    assert pairing
    for i in pairing:
        above, level = [], depth(steps[i])
        for line in reversed(steps[:i]):
            if depth(line) < level:
                above, level = [*above, line], depth(line)
        assert not [line for line in above if "Join" in line]


def test_trader_pnl_deals_trades_before_summing(spark, odd_dir, monkeypatch):
    from stratum.plans import desk_mart as M
    trades, _, rates = T._inputs(spark, odd_dir)
    usual = [tuple(r) for r in M.trader_pnl(trades, rates).collect()]
    monkeypatch.setattr(M, "TASK_TRADES", 10)
    small = M.trader_pnl(trades, rates)
    assert "REPARTITION_BY_NUM" in small._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(small, usual, rel=1e-9)


def test_sums_of_a_first_batch_are_not_merged(spark, tmp_path, monkeypatch):
    """With nothing stored there is nothing to add, and the wide sums need no second shuffle."""
    from stratum.plans import desk_mart as M
    merged = []
    monkeypatch.setattr(M, "merge_sums", lambda *sums, merge=M.merge_sums: merged.append(len(sums)) or merge(*sums))
    first, later = date(2024, 3, 1), date(2024, 3, 4)
    prices = T.stage_stock_prices(spark.createDataFrame([(later, "AAA", 11.0, 0.0, 0.0, 12.0, 1)], QUOTES))
    weights = spark.createDataFrame([("North America", "Equity Desk", 0.5)], "region string, desk string, target_allocation double")
    marts = M.PnlMarts(spark, str(tmp_path), prices, T.stage_fx_rates(spark.createDataFrame([], RATES)), weights)
    for version, rows in enumerate([[(1, first, "Eden", "Equity Desk", "AAA", 10, 10.0, "BUY", None)],
                                    [(2, later, "Eden", "Equity Desk", "AAA", 10, 12.0, "SELL", None)]]):
        marts.apply(spark.createDataFrame(rows, T.TRADE_SCHEMA), version)
    assert merged == [1, 2]
    assert [r.total_pnl_usd for r in marts.desk_mart().collect()] == [20.0]


def test_marts_keep_one_narrow_row_per_trade(spark, tmp_path):
    """Trades alone with their id need no rows for their legs, and later ones leave their sums as they are."""
    from stratum.plans.desk_mart import PnlMarts
    first, later = date(2024, 3, 1), date(2024, 3, 4)
    prices = T.stage_stock_prices(spark.createDataFrame([(d, "AAA", 11.0, 0.0, 0.0, 12.0, 1) for d in (first, later)], QUOTES))
    weights = spark.createDataFrame([("North America", "Equity Desk", 0.5)], "region string, desk string, target_allocation double")
    marts = PnlMarts(spark, str(tmp_path), prices, T.stage_fx_rates(spark.createDataFrame([], RATES)), weights)
    marts.apply(spark.createDataFrame([(i, first, "Eden", "Equity Desk", "AAA", 10, 10.0 + i, "BUY", None) for i in range(3)]
                                      + [(9, later, "Eden", "Equity Desk", "AAA", 10, 12.0, "SELL", None)], T.TRADE_SCHEMA), 0)
    assert marts.sums.read().count() == 4
    assert len(marts.sums.schema) < 35
    assert [r.total_trades for r in marts.desk_mart().collect()] == [3]


def test_execution_labels_are_not_shuffled(spark):
    """They are long and follow from the prices, so pairs get them after their trades have met."""
    day = date(2024, 3, 1)
    trades = spark.createDataFrame([(1, day, "Eden", "Equity Desk", "AAA", 10, 10.0, "BUY", None)], T.TRADE_SCHEMA)
    prices = T.stage_stock_prices(spark.createDataFrame([(day, "AAA", 11.0, 0.0, 0.0, 12.0, 1)], QUOTES))
    steps = T.equity_trade_pnl(trades, prices)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    pairing = [i for i, line in enumerate(steps) if "Join" in line and "buy_date" in line and "sell_date" in line]
    assert len(pairing) == 2
    for i in pairing:
        end = next((j for j in range(i + 1, len(steps)) if depth(steps[j]) <= depth(steps[i])), len(steps))
        assert not [line for line in steps[i + 1:end] if "vs_open_price" in line]
