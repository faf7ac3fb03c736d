SELECT desk, trader_name, count(*) AS matched_pairs, sum(pnl_usd) AS total_pnl_usd
FROM (SELECT desk, trader_name, pnl_usd FROM ({match_equity_trades})
      UNION ALL SELECT desk, trader_name, pnl_usd FROM ({match_fx_trades}))
GROUP BY desk, trader_name
