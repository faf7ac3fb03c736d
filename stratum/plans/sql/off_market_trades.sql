WITH t AS (SELECT * FROM trade_book QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC) = 1),
r AS (SELECT run_date, ticker, min(low) AS lo, max(high) AS hi
      FROM (SELECT run_date, ticker, low, high FROM stock_quotes UNION ALL SELECT run_date, currency_pair_name, low, high FROM fx_quotes) GROUP BY ALL)
SELECT trade_id, trade_date, trader_name, desk, t.ticker, price, lo, hi, greatest(lo - price, price - hi)
FROM t JOIN r ON t.ticker = r.ticker AND trade_date = run_date WHERE price < lo OR price > hi
