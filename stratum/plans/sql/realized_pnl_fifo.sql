-- Every trade covers a range of unit numbers; overlapping ranges of buys and sells close each other.
WITH trades AS (
  SELECT desk, trader_name, ticker, trade_type, price, quantity,
         sum(quantity) OVER (PARTITION BY desk, trader_name, ticker, trade_type ORDER BY trade_date, booked_at, trade_id) AS upto
  FROM (SELECT * FROM trade_book QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC) = 1)
  WHERE trade_type IN ('BUY', 'SELL') AND ticker IS NOT NULL AND price IS NOT NULL AND quantity > 0
), closed AS (
  SELECT desk, trader_name, ticker, least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity) AS units,
         s.price - b.price AS gain
  FROM trades b JOIN trades s USING (desk, trader_name, ticker)
  WHERE b.trade_type = 'BUY' AND s.trade_type = 'SELL' AND b.upto > s.upto - s.quantity AND s.upto > b.upto - b.quantity
), earned AS (SELECT desk, trader_name, ticker, sum(units) AS units, sum(units * gain) AS pnl FROM closed GROUP BY ALL),
positions AS (
  SELECT desk, trader_name, ticker, sum(CASE trade_type WHEN 'BUY' THEN quantity ELSE -quantity END) AS open_quantity FROM trades GROUP BY ALL)
SELECT desk, trader_name, ticker, CAST(coalesce(units, 0) AS BIGINT) AS closed_quantity, coalesce(pnl, 0) AS realized_pnl,
       CAST(open_quantity AS BIGINT) AS open_quantity
FROM positions LEFT JOIN earned USING (desk, trader_name, ticker)
