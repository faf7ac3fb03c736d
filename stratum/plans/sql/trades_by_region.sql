SELECT region, count(*) AS total_trades FROM ({pnl_by_desk}) m GROUP BY 1
