-- The next success after a failed run names its series.
WITH runs AS (SELECT *, min(CASE WHEN state = 'SUCCEEDED' THEN scheduled_time END) OVER later AS recovered_at,
                     count(*) FILTER (WHERE state = 'SUCCEEDED') OVER later AS successes_left
              FROM task_history WHERE state IN ('SUCCEEDED', 'FAILED')
              WINDOW later AS (PARTITION BY name ORDER BY scheduled_time, run_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT name, first(run_id ORDER BY scheduled_time, run_id), min(scheduled_time), max(scheduled_time), count(*),
       last(error_message ORDER BY scheduled_time, run_id), recovered_at,
       date_diff('microsecond', min(scheduled_time), recovered_at) / 1e6
FROM runs WHERE state = 'FAILED' GROUP BY name, successes_left, recovered_at
