SELECT ticker, CAST(sum(best_price_trades) AS BIGINT) AS best, CAST(sum(worst_price_trades) AS BIGINT) AS worst
FROM ({pnl_by_desk}) m GROUP BY 1
