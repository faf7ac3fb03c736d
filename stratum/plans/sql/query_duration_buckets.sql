SELECT CASE WHEN total_elapsed_time <= 60000 THEN 'Less than 60 seconds'
            WHEN total_elapsed_time <= 300000 THEN '60 seconds to 5 minutes'
            WHEN total_elapsed_time <= 1800000 THEN '5 minutes to 30 minutes'
            ELSE 'more than 30 minutes' END AS buckets,
       count(*) AS number_of_queries
FROM query_history
WHERE warehouse_name = 'ANALYTICS_WH' AND CAST(start_time AS DATE) > CAST(DATE '2024-03-31' - INTERVAL 1 MONTH AS DATE)
  AND total_elapsed_time > 0
GROUP BY 1
