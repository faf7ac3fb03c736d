"""Corrections, positions and P&L of the trade book, and how many queries ran at once."""

from datetime import date, datetime

import pytest

from stratum.operators.relational import union_all
from stratum.plans import desk_mart, positions, reference_sql, risk, workload
from stratum.session import work_dir
from stratum.sources.tables import read_stored

from .compare import assert_same_rows
from .conftest import duck

JOBS = {"trade_book_corrected": positions.trade_book_corrected_job, "quotes_combined": positions.quotes_combined_job,
        "daily_portfolio_value": positions.daily_portfolio_value_job, "realized_pnl_fifo": positions.realized_pnl_fifo_job,
        "trader_pnl": desk_mart.trader_pnl_job, "query_concurrency": workload.query_concurrency_job,
        "off_market_trades": risk.off_market_trades_job, "desk_value_at_risk": risk.desk_value_at_risk_job}
BOOK = ("trade_id long, trade_date date, trader_name string, desk string, ticker string, quantity long, price double, "
        "trade_type string, notes string, booked_at timestamp_ntz")


def _trade(trade_id, kind, quantity, price, day=1, hour=9, ticker="AAA"):
    return (trade_id, date(2024, 3, day), "Eden", "Equity Desk", ticker, quantity, price, kind, None, datetime(2024, 3, day, hour))


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    assert_same_rows(JOBS[name](spark, tables), duck(tables).execute(reference_sql(name)).fetchall())


def test_amendments_in_any_order(spark):
    first = [_trade(1, "BUY", None, 5.0), _trade(2, "BUY", 10, 5.0), _trade(3, "BUY", 10, 5.0)]
    saved, removed, again = _trade(1, "BUY", 7, 5.0, hour=11), _trade(2, "BUY", 10, None, hour=12), _trade(2, "BUY", 11, 6.0, hour=10)
    book = spark.createDataFrame([*first, first[2], saved, removed, again], BOOK)
    paths = positions.correct_trade_book(book, work_dir(spark, "t_corrections"))
    kept, rejected = read_stored(spark, paths["trade_book"]), read_stored(spark, paths["rejected_trades"])
    assert {(r.trade_id, r.quantity, r.amended) for r in kept.collect()} == {(1, 7, True), (3, 10, False)}
    assert [(r.trade_id, r.price, r.amended) for r in rejected.collect()] == [(2, None, True)]
    late = spark.createDataFrame([again, saved], BOOK)
    everything = union_all(kept, rejected)
    assert_same_rows(positions.apply_amendments(everything, late), [tuple(r) for r in everything.collect()])


def test_first_in_first_out_across_a_split_day(spark):
    book = [_trade(1, "BUY", 10, 1.0), _trade(2, "BUY", 10, 2.0, hour=10), _trade(3, "BUY", 10, 4.0, hour=11),
            _trade(4, "SELL", 15, 5.0, day=2), _trade(5, "SELL", 3, 7.0, ticker="BBB"), _trade(6, "SELL", 0, 7.0)]
    got = {r.ticker: tuple(r)[3:] for r in positions.realized_pnl_fifo(spark.createDataFrame(book, BOOK)).collect()}
    assert got == {"AAA": (15, 15 * 5.0 - 10 * 1.0 - 5 * 2.0, 15), "BBB": (0, 0.0, -3)}


def test_concurrency_over_midnight(spark):
    rows = [("W", datetime(2024, 1, 31, 23, 59, 59), 2 * 86_400_000), ("W", datetime(2024, 2, 1, 12), 1_500),
            ("W", datetime(2024, 2, 1, 12, 0, 1, 500_000), 500), (None, datetime(2024, 2, 1), 1), ("W", datetime(2024, 2, 1), 0)]
    history = spark.createDataFrame(rows, "warehouse_name string, start_time timestamp_ntz, total_elapsed_time long")
    got = {(r.warehouse_name, r.running): (r.seconds, r.first_at, r.over_limit) for r in workload.query_concurrency(history, limit=1).collect()}
    assert got == {("W", 1): (2 * 86_400 - 2.0, rows[0][1], False), ("W", 2): (2.0, rows[1][1], True), (None, 1): (0.001, rows[3][1], False)}
