SELECT trade_date, sum(total_pnl_usd) AS daily_pnl FROM ({pnl_by_desk}) m GROUP BY 1
