SELECT t.trade_id, t.trade_date, t.desk, t.ticker, t.trader_name FROM trade_book t
WHERE t.desk IN ('Equity Desk', 'FX Desk')
  AND NOT EXISTS (SELECT 1 FROM stock_quotes q WHERE t.desk = 'Equity Desk' AND q.ticker = t.ticker
                  AND q.run_date = t.trade_date AND q.run_date >= DATE '2024-01-01')
  AND NOT EXISTS (SELECT 1 FROM fx_quotes r WHERE t.desk = 'FX Desk' AND r.currency_pair_name = t.ticker
                  AND r.run_date = t.trade_date AND r.run_date >= DATE '2024-01-01')
