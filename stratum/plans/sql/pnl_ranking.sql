SELECT desk, ticker, sum(cumulative_pnl_usd) AS total_pnl FROM ({pnl_by_desk}) m GROUP BY 1, 2
