WITH trades AS (
  SELECT desk, ticker, trade_date, CASE trade_type WHEN 'BUY' THEN quantity WHEN 'SELL' THEN -quantity END AS moved
  FROM (SELECT * FROM trade_book QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC) = 1)
  WHERE ticker IS NOT NULL
), quotes AS (
  SELECT ticker, run_date, min(close) AS close
  FROM (SELECT ticker, run_date, close FROM stock_quotes UNION ALL SELECT currency_pair_name, run_date, close FROM fx_quotes)
  GROUP BY ticker, run_date
), days AS (SELECT DISTINCT run_date AS valuation_date FROM quotes WHERE run_date >= DATE '2024-01-01'),
held AS (
  SELECT valuation_date, desk, ticker, CAST(sum(moved) AS BIGINT) AS net_quantity
  FROM days JOIN trades ON trade_date <= valuation_date WHERE moved IS NOT NULL GROUP BY ALL HAVING sum(moved) <> 0)
SELECT held.valuation_date, held.desk, held.ticker, net_quantity, q.run_date AS price_date, q.close, net_quantity * q.close AS market_value
FROM held ASOF LEFT JOIN quotes q ON held.ticker = q.ticker AND held.valuation_date >= q.run_date
