WITH eligible AS (
  SELECT * FROM query_history
  WHERE warehouse_name = 'ANALYTICS_WH' AND CAST(start_time AS DATE) > DATE '2024-03-31' - INTERVAL 1 DAY
    AND total_elapsed_time > 0 AND error_code IS NULL AND partitions_scanned IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY partitions_scanned DESC, query_id ASC) AS query_id_int FROM eligible
)
SELECT query_id, query_id_int, query_text, total_elapsed_time / 1000.0 AS query_execution_time_seconds,
       partitions_scanned, partitions_total
FROM numbered ORDER BY total_elapsed_time DESC, query_id ASC LIMIT 50
