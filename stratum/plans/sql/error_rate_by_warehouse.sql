SELECT warehouse_name, count(*) AS n_queries, count(error_code) AS n_errors, count(error_code) / count(*) AS error_share
FROM query_history GROUP BY 1
