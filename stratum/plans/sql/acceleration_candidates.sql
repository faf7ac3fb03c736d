SELECT query_id, eligible_query_acceleration_time FROM query_history
WHERE eligible_query_acceleration_time IS NOT NULL AND start_time > TIMESTAMP '2024-03-31 23:59:59' - INTERVAL 7 DAY
ORDER BY eligible_query_acceleration_time DESC, query_id
