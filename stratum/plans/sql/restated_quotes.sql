SELECT ticker, run_date, count(*) AS n_rows, count(DISTINCT close) AS n_closes, min(close) AS min_close,
       max(close) AS max_close
FROM stock_quotes GROUP BY 1, 2 HAVING count(DISTINCT close) > 1
