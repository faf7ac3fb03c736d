SELECT receiver_ip, date_trunc('hour', logged_at), count(DISTINCT log_id), count(DISTINCT log_id) FILTER (WHERE error_message IS NOT NULL),
       count(DISTINCT log_id) FILTER (WHERE error_message IS NOT NULL) / count(DISTINCT log_id), count(DISTINCT sender_ip)
FROM network_log GROUP BY 1, 2
