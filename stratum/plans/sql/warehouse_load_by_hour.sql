SELECT warehouse_name, CAST(hour(start_time) AS INTEGER) AS hour_of_day, avg(avg_running) AS mean_running,
       avg(avg_queued_load) AS mean_queued, count(*) AS n_hours
FROM warehouse_load GROUP BY 1, 2
