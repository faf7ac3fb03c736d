SELECT desk, count(*) AS n_trades,
       CASE lower(trim(desk)) WHEN 'equity desk' THEN 'Equity Desk' WHEN 'fx desk' THEN 'FX Desk' END AS resembles
FROM trade_book WHERE desk NOT IN ('Equity Desk', 'FX Desk') GROUP BY desk
