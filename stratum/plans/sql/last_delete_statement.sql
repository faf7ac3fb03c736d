SELECT query_id, query_text, start_time FROM query_history
WHERE lower(substr(query_text, 1, 6)) = 'delete'
ORDER BY start_time DESC, query_id DESC LIMIT 1
