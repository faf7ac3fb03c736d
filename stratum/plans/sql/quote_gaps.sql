WITH spans AS (SELECT ticker, min(run_date) AS first_day, max(run_date) AS last_day FROM stock_quotes GROUP BY 1),
days AS (SELECT ticker, CAST(d AS DATE) AS run_date FROM spans, generate_series(first_day, last_day, INTERVAL 1 DAY) g(d))
SELECT ticker, run_date FROM days
WHERE dayofweek(run_date) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM stock_quotes q WHERE q.ticker = days.ticker AND q.run_date = days.run_date)
