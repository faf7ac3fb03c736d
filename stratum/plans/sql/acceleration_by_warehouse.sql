SELECT warehouse_name, CAST(sum(eligible_query_acceleration_time) AS BIGINT) AS total_eligible_time FROM query_history
WHERE eligible_query_acceleration_time IS NOT NULL AND start_time > TIMESTAMP '2024-03-31 23:59:59' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY total_eligible_time DESC, warehouse_name NULLS LAST
