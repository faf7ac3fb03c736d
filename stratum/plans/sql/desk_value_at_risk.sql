-- Carries every held ticker's price over all days and values the holdings on each.
WITH days AS (SELECT DISTINCT run_date AS d FROM stock_quotes),
c AS (SELECT ticker, run_date, min(close) AS close FROM stock_quotes GROUP BY ALL),
t AS (SELECT * FROM trade_book QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC) = 1),
h AS (SELECT desk, ticker, sum(CASE trade_type WHEN 'BUY' THEN quantity WHEN 'SELL' THEN -quantity END) AS q FROM t
      WHERE trade_date <= (SELECT max(d) FROM days) AND ticker IN (SELECT ticker FROM c) GROUP BY ALL HAVING q <> 0),
p AS (SELECT d, k.ticker, c.close AS price FROM (SELECT d, ticker FROM days, (SELECT DISTINCT ticker FROM h)) k
      ASOF LEFT JOIN c ON k.ticker = c.ticker AND k.d >= c.run_date),
m AS (SELECT *, lag(price) OVER (PARTITION BY ticker ORDER BY d) AS before, last_value(price) OVER (PARTITION BY ticker ORDER BY d
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final FROM p),
r AS (SELECT desk, d, sum(q * final * CASE WHEN before <> 0 THEN price / before - 1 ELSE 0 END) AS result, sum(q * final) AS value
      FROM h JOIN m USING (ticker) GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY desk ORDER BY result, d) AS k, count(*) OVER (PARTITION BY desk) AS n
      FROM r WHERE d > (SELECT min(d) FROM days))
SELECT (SELECT max(d) FROM days), desk, max(value), max(n), -max(result) FILTER (WHERE k = ceil(n / 20)), -max(result) FILTER (WHERE k = ceil(n / 100)),
       -avg(result) FILTER (WHERE k <= ceil(n / 20)), min(d) FILTER (WHERE k = 1) FROM o GROUP BY desk
