-- Equity trades scored against every quote row of their ticker and date.
WITH legs AS (
  SELECT t.trade_id, t.trade_date, t.trader_name, t.desk, t.ticker, t.quantity, t.price AS p, t.trade_type, t.notes,
         q.open AS o, q.close AS c
  FROM trade_book t JOIN stock_quotes q ON q.ticker = t.ticker AND q.run_date = t.trade_date AND q.run_date >= DATE '2024-01-01'
  WHERE t.desk = 'Equity Desk'
)
SELECT trade_id, trade_date, trader_name, desk, ticker, quantity, p AS trade_price, trade_type, notes,
       o AS day_open, c AS day_close,
       CASE trade_type WHEN 'BUY' THEN round((o - p) / o * 100, 2) WHEN 'SELL' THEN round((p - o) / o * 100, 2) END AS vs_open_performance_pct,
       CASE trade_type WHEN 'BUY' THEN round((c - p) / c * 100, 2) WHEN 'SELL' THEN round((p - c) / c * 100, 2) END AS vs_close_performance_pct,
       round((c - o) / o * 100, 2) AS market_daily_performance_pct,
       CASE trade_type
         WHEN 'BUY' THEN CASE WHEN p < o THEN 'Better than open' WHEN p > o THEN 'Worse than open' ELSE 'Equal to open' END
         WHEN 'SELL' THEN CASE WHEN p > o THEN 'Better than open' WHEN p < o THEN 'Worse than open' ELSE 'Equal to open' END
       END AS vs_open_price,
       CASE trade_type
         WHEN 'BUY' THEN CASE WHEN p < c THEN 'Better than close' WHEN p > c THEN 'Worse than close' ELSE 'Equal to close' END
         WHEN 'SELL' THEN CASE WHEN p > c THEN 'Better than close' WHEN p < c THEN 'Worse than close' ELSE 'Equal to close' END
       END AS vs_close_price,
       CASE trade_type
         WHEN 'BUY' THEN CASE WHEN p < o AND p < c THEN 'Best price of day' WHEN p > o AND p > c THEN 'Worst price of day' ELSE 'Middle price of day' END
         WHEN 'SELL' THEN CASE WHEN p > o AND p > c THEN 'Best price of day' WHEN p < o AND p < c THEN 'Worst price of day' ELSE 'Middle price of day' END
       END AS price_performance,
       CASE trade_type WHEN 'BUY' THEN round((c - p) / p * 100, 2) WHEN 'SELL' THEN round((p - o) / o * 100, 2) END AS relative_performance_pct
FROM legs
