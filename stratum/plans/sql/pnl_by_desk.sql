-- Daily desk mart over the combined trade P&L rows (the trade_pnl query is inlined as {trade_pnl}).
WITH tp AS ({trade_pnl}),
daily AS (
  SELECT desk, ticker, sell_date AS trade_date,
         CASE WHEN ticker LIKE '%/%' THEN 'Europe' ELSE 'North America' END AS region,
         count(DISTINCT buy_trade_id) AS total_trades, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         sum(pnl_usd) AS total_pnl_usd, avg(quantity) AS avg_trade_size, avg(pnl_usd) AS avg_pnl_usd,
         avg(vs_open_performance_pct) AS avg_vs_open_performance_pct,
         avg(vs_close_performance_pct) AS avg_vs_close_performance_pct,
         avg(market_daily_performance_pct) AS avg_market_performance_pct,
         avg(relative_performance_pct) AS avg_relative_performance_pct,
         count(*) FILTER (WHERE price_performance = 'Best price of day') AS best_price_trades,
         count(*) FILTER (WHERE price_performance = 'Worst price of day') AS worst_price_trades,
         count(*) FILTER (WHERE price_performance = 'Middle price of day') AS middle_price_trades
  FROM tp GROUP BY 1, 2, 3, 4
)
SELECT *, sum(total_pnl_usd) OVER (PARTITION BY desk, ticker ORDER BY trade_date
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pnl_usd
FROM daily
