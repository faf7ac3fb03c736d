SELECT query_id, substr(query_text, 1, 50) AS partial_query_text, user_name, warehouse_name,
       bytes_spilled_to_local_storage, bytes_spilled_to_remote_storage
FROM query_history
WHERE (bytes_spilled_to_local_storage > 0 OR bytes_spilled_to_remote_storage > 0)
  AND CAST(start_time AS DATE) > DATE '2024-03-31' - INTERVAL 45 DAY
ORDER BY bytes_spilled_to_remote_storage ASC, bytes_spilled_to_local_storage DESC, query_id ASC LIMIT 10
