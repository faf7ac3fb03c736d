-- Cuts time at every start, end and month, and counts the queries that cover each piece.
WITH q AS (SELECT query_id, coalesce(warehouse_name, '') AS w, user_name AS u, start_time AS s, start_time + to_milliseconds(total_elapsed_time) AS e
           FROM query_history WHERE total_elapsed_time > 0),
cuts AS (SELECT w, s AS t FROM q UNION SELECT w, e FROM q
         UNION SELECT w, unnest(generate_series(date_trunc('month', min(s)), max(e), INTERVAL 1 MONTH)) FROM q GROUP BY w),
pieces AS (SELECT w, t, lead(t) OVER (PARTITION BY w ORDER BY t) AS until FROM cuts),
shares AS (SELECT w, t, until, u, query_id, date_diff('microsecond', t, until) / 1e6 AS secs, count(*) OVER (PARTITION BY w, t) AS n
           FROM pieces JOIN q USING (w) WHERE s <= t AND e >= until)
SELECT date_trunc('month', t)::DATE, nullif(w, ''), u, count(DISTINCT query_id), sum(secs), sum(secs / n) FROM shares GROUP BY 1, 2, 3
