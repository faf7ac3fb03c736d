-- Combined equity and FX trade P&L rows, written directly from the model definitions.
WITH trades AS (
  SELECT trade_id, trade_date, trader_name, desk, ticker, quantity, price, trade_type, notes FROM trade_book
), prices AS (
  SELECT run_date, ticker, open AS open_price, close AS close_price FROM stock_quotes WHERE run_date >= DATE '2024-01-01'
), rates AS (
  SELECT run_date, currency_pair_name, open AS open_rate, close AS close_rate FROM fx_quotes WHERE run_date >= DATE '2024-01-01'
), eq_pairs AS (
  SELECT b.trade_id AS buy_trade_id, b.trade_date AS buy_date, b.trader_name, b.desk, b.ticker, b.quantity,
         b.price AS buy_price, s.trade_id AS sell_trade_id, s.trade_date AS sell_date, s.price AS sell_price,
         s.notes AS sell_notes, (s.price - b.price) * b.quantity AS pnl, (s.price - b.price) * b.quantity AS pnl_usd
  FROM trades b JOIN trades s
    ON b.ticker = s.ticker AND b.trader_name = s.trader_name AND b.trade_date <= s.trade_date
  WHERE b.desk = 'Equity Desk' AND s.desk = 'Equity Desk' AND b.trade_type = 'BUY' AND s.trade_type = 'SELL'
), fx_pairs AS (
  SELECT b.trade_id AS buy_trade_id, b.trade_date AS buy_date, b.trader_name, b.desk, b.ticker, b.quantity,
         b.price AS buy_price, s.trade_id AS sell_trade_id, s.trade_date AS sell_date, s.price AS sell_price,
         s.notes AS sell_notes, (s.price - b.price) * b.quantity AS pnl,
         (s.price - b.price) * b.quantity * r.close_rate AS pnl_usd
  FROM trades b JOIN trades s
    ON b.ticker = s.ticker AND b.trader_name = s.trader_name AND b.trade_date = s.trade_date
  JOIN rates r ON r.currency_pair_name = b.ticker AND r.run_date = s.trade_date
  WHERE b.desk = 'FX Desk' AND s.desk = 'FX Desk' AND b.trade_type = 'BUY' AND s.trade_type = 'SELL'
), legs_raw AS (
  SELECT t.*, p.open_price AS o, p.close_price AS c FROM trades t
    JOIN prices p ON p.ticker = t.ticker AND p.run_date = t.trade_date WHERE t.desk = 'Equity Desk'
  UNION ALL
  SELECT t.*, r.open_rate AS o, r.close_rate AS c FROM trades t
    JOIN rates r ON r.currency_pair_name = t.ticker AND r.run_date = t.trade_date WHERE t.desk = 'FX Desk'
), legs AS (
  SELECT trade_id, trade_date, trader_name, desk, ticker, quantity, price AS trade_price, trade_type, notes,
    o AS day_open, c AS day_close,
    CASE trade_type WHEN 'BUY' THEN round((o - price) / o * 100, 2) WHEN 'SELL' THEN round((price - o) / o * 100, 2) END AS vs_open_performance_pct,
    CASE trade_type WHEN 'BUY' THEN round((c - price) / c * 100, 2) WHEN 'SELL' THEN round((price - c) / c * 100, 2) END AS vs_close_performance_pct,
    round((c - o) / o * 100, 2) AS market_daily_performance_pct,
    CASE trade_type
      WHEN 'BUY' THEN CASE WHEN price < o THEN 'Better than open' WHEN price > o THEN 'Worse than open' ELSE 'Equal to open' END
      WHEN 'SELL' THEN CASE WHEN price > o THEN 'Better than open' WHEN price < o THEN 'Worse than open' ELSE 'Equal to open' END
    END AS vs_open_price,
    CASE trade_type
      WHEN 'BUY' THEN CASE WHEN price < c THEN 'Better than close' WHEN price > c THEN 'Worse than close' ELSE 'Equal to close' END
      WHEN 'SELL' THEN CASE WHEN price > c THEN 'Better than close' WHEN price < c THEN 'Worse than close' ELSE 'Equal to close' END
    END AS vs_close_price,
    CASE trade_type
      WHEN 'BUY' THEN CASE WHEN price < o AND price < c THEN 'Best price of day' WHEN price > o AND price > c THEN 'Worst price of day' ELSE 'Middle price of day' END
      WHEN 'SELL' THEN CASE WHEN price > o AND price > c THEN 'Best price of day' WHEN price < o AND price < c THEN 'Worst price of day' ELSE 'Middle price of day' END
    END AS price_performance,
    CASE trade_type WHEN 'BUY' THEN round((c - price) / price * 100, 2) WHEN 'SELL' THEN round((price - o) / o * 100, 2) END AS relative_performance_pct
  FROM legs_raw
), pairs AS (
  SELECT buy_trade_id, buy_date, trader_name, desk, ticker, quantity, buy_price, sell_trade_id, sell_date, sell_price, sell_notes, pnl, pnl_usd FROM eq_pairs
  UNION ALL
  SELECT buy_trade_id, buy_date, trader_name, desk, ticker, quantity, buy_price, sell_trade_id, sell_date, sell_price, sell_notes, pnl, pnl_usd FROM fx_pairs
)
SELECT l.*, p.pnl, p.pnl_usd, p.buy_trade_id, p.sell_trade_id, p.buy_date, p.sell_date, p.buy_price, p.sell_price, p.sell_notes
FROM legs l JOIN pairs p
  ON (l.trade_id = p.buy_trade_id OR l.trade_id = p.sell_trade_id)
 AND ((l.desk = 'Equity Desk' AND p.desk = 'Equity Desk') OR (l.desk = 'FX Desk' AND p.desk = 'FX Desk'))
