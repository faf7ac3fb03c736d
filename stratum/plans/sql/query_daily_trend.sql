WITH top_hash AS (
  SELECT query_parameterized_hash FROM query_history GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 1
)
SELECT CAST(start_time AS DATE) AS day, CAST(sum(total_elapsed_time) AS BIGINT) AS total_elapsed_time,
       min(query_id) AS sample_query_id
FROM query_history
WHERE query_parameterized_hash = (SELECT query_parameterized_hash FROM top_hash)
  AND CAST(start_time AS DATE) >= DATE '2024-03-31' - INTERVAL 30 DAY
GROUP BY 1
