SELECT CAST(start_time AS DATE) AS date, warehouse_name, sum(avg_running) AS sum_running,
       sum(avg_queued_load) AS sum_queued
FROM warehouse_load
WHERE CAST(CAST(start_time AS DATE) AS TIMESTAMP) >= TIMESTAMP '2024-03-31 23:59:59' - INTERVAL 1 MONTH
GROUP BY 1, 2 HAVING sum(avg_queued_load) > 0
