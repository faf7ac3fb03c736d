SELECT trade_date, avg(avg_pnl_usd) AS avg_pnl, avg(avg_market_performance_pct) AS market_pct,
       avg(avg_relative_performance_pct) AS relative_pct FROM ({pnl_by_desk}) m GROUP BY 1
