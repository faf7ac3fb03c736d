"""Each query that has a reference SQL file matches DuckDB running it over the same tables."""

import pytest

from stratum.plans import bookings as B
from stratum.plans import reference_sql
from stratum.plans import sales as S
from stratum.plans import trading as T
from stratum.plans import trading_runs as R

from .compare import assert_same_rows
from .conftest import duck

JOBS = {
    "stage_trades": T.stage_trades_job, "stage_stock_prices": T.stage_stock_prices_job,
    "stage_fx_rates": T.stage_fx_rates_job, "stage_weights": T.stage_weights_job,
    "match_equity_trades": T.match_equity_trades_job, "match_fx_trades": T.match_fx_trades_job,
    "execution_quality": T.execution_quality_job, "equity_trade_pnl": T.equity_trade_pnl_job,
    "fx_trade_pnl": T.fx_trade_pnl_job, "pnl_vs_target": T.pnl_vs_target_job, "pnl_ranking": T.pnl_ranking_job,
    "daily_pnl": T.daily_pnl_job, "pnl_vs_market": T.pnl_vs_market_job, "trades_by_region": T.trades_by_region_job,
    "best_worst_executions": T.best_worst_executions_job, "trade_source_tests": R.trade_source_tests_job,
    "trade_id_uniqueness": R.trade_id_uniqueness_job, "trade_not_null_check": R.trade_not_null_check_job,
    "bookings_combined": B.bookings_combined_job, "booking_customers": B.booking_customers_job,
    "sales_conform": S.sales_conform_job, "sales_delivered": S.sales_delivered_job,
    "masked_customers": S.masked_customers_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    assert_same_rows(JOBS[name](spark, tables), duck(tables).execute(reference_sql(name)).fetchall(), rel=1e-9)
