WITH grouped AS (
  SELECT trade_date, desk, region, sum(total_pnl_usd) AS portfolio_value_usd,
         avg(avg_vs_open_performance_pct) AS portfolio_vs_open_performance,
         avg(avg_vs_close_performance_pct) AS portfolio_vs_close_performance,
         avg(avg_market_performance_pct) AS portfolio_market_performance,
         avg(avg_relative_performance_pct) AS portfolio_relative_performance,
         CAST(sum(best_price_trades) AS BIGINT) AS total_best_price_trades,
         CAST(sum(worst_price_trades) AS BIGINT) AS total_worst_price_trades,
         CAST(sum(middle_price_trades) AS BIGINT) AS total_middle_price_trades
  FROM ({pnl_by_desk}) m GROUP BY 1, 2, 3
), totals AS (
  SELECT *, sum(portfolio_value_usd) OVER (PARTITION BY trade_date) AS total_portfolio_value_usd FROM grouped
), shares AS (
  SELECT t.*, w.target_allocation,
         CASE WHEN t.total_portfolio_value_usd <> 0 THEN t.portfolio_value_usd / t.total_portfolio_value_usd END AS actual_allocation
  FROM totals t JOIN desk_targets w ON w.desk = t.desk AND w.region = t.region
)
SELECT trade_date, desk, region, target_allocation, portfolio_value_usd, total_portfolio_value_usd,
       portfolio_vs_open_performance, portfolio_vs_close_performance, portfolio_market_performance,
       portfolio_relative_performance, total_best_price_trades, total_worst_price_trades, total_middle_price_trades,
       actual_allocation, actual_allocation - target_allocation AS allocation_variance,
       CASE WHEN actual_allocation > target_allocation THEN 'Overweight'
            WHEN actual_allocation < target_allocation THEN 'Underweight' ELSE 'On Target' END AS allocation_status
FROM shares
