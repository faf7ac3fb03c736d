SELECT query_hash, count(*) AS query_count, CAST(sum(total_elapsed_time) AS BIGINT) AS total_elapsed_time,
       min(query_id) AS sample_query_id
FROM query_history
WHERE warehouse_name = 'ANALYTICS_WH' AND CAST(start_time AS DATE) >= DATE '2024-03-31' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY total_elapsed_time DESC NULLS FIRST, query_hash LIMIT 100
