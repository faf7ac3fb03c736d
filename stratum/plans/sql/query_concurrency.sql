WITH queries AS (
  SELECT warehouse_name, start_time, start_time + to_milliseconds(total_elapsed_time) AS end_time
  FROM query_history WHERE total_elapsed_time > 0
), moments AS (
  SELECT warehouse_name, moment, sum(change) AS change
  FROM (SELECT warehouse_name, start_time AS moment, 1 AS change FROM queries
        UNION ALL SELECT warehouse_name, end_time, -1 FROM queries) GROUP BY ALL
), steps AS (
  SELECT warehouse_name, moment, CAST(sum(change) OVER w AS BIGINT) AS running, lead(moment) OVER w AS until
  FROM moments WINDOW w AS (PARTITION BY warehouse_name ORDER BY moment))
SELECT warehouse_name, running, sum(epoch_us(until) - epoch_us(moment)) / 1e6 AS seconds, min(moment) AS first_at, running > 4 AS over_limit
FROM steps WHERE running > 0 GROUP BY warehouse_name, running
