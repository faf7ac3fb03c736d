WITH q AS (SELECT *, start_time < TIMESTAMP '2024-03-01' AS early FROM query_history WHERE total_elapsed_time > 0 AND error_code IS NULL),
m AS (SELECT query_parameterized_hash AS h, count(*) FILTER (WHERE early) AS b, count(*) FILTER (WHERE NOT early) AS a,
             median(total_elapsed_time) FILTER (WHERE early) AS mb, median(total_elapsed_time) FILTER (WHERE NOT early) AS ma, min(query_id) AS id
      FROM q GROUP BY 1)
SELECT h, b, a, mb, ma, (ma - mb) / mb * 100, id FROM m WHERE a > 0 AND b > 0
