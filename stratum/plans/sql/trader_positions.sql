SELECT desk, trader_name, ticker,
       CAST(coalesce(sum(quantity) FILTER (WHERE trade_type = 'BUY'), 0) AS BIGINT) AS bought,
       CAST(coalesce(sum(quantity) FILTER (WHERE trade_type = 'SELL'), 0) AS BIGINT) AS sold,
       sum(abs(quantity * price)) FILTER (WHERE trade_type IN ('BUY', 'SELL')) AS gross_notional,
       count(*) AS n_trades,
       CAST(coalesce(sum(quantity) FILTER (WHERE trade_type = 'BUY'), 0) - coalesce(sum(quantity) FILTER (WHERE trade_type = 'SELL'), 0) AS BIGINT) AS net_position
FROM trade_book WHERE desk IN ('Equity Desk', 'FX Desk') GROUP BY 1, 2, 3
