SELECT warehouse_name, count(*) AS query_count, CAST(sum(bytes_scanned) AS BIGINT) AS bytes_scanned,
       sum(bytes_scanned * percentage_scanned_from_cache) AS bytes_scanned_from_cache,
       sum(bytes_scanned * percentage_scanned_from_cache) / sum(bytes_scanned) AS percent_scanned_from_cache
FROM query_history
WHERE start_time >= TIMESTAMP '2024-03-31 23:59:59' - INTERVAL 1 MONTH AND bytes_scanned > 0
GROUP BY 1 ORDER BY percent_scanned_from_cache ASC, warehouse_name NULLS LAST
