-- Each workflow start that has a later one, with its run's state from the rows before that one.
WITH l AS (SELECT *, (event_time, log_id) AS moment FROM (SELECT *, CASE WHEN regexp_full_match(event_time_text, '[A-Z][a-z]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}[AP]M') THEN timezone('UTC', try_strptime(event_time_text, '%b %d %Y %I:%M:%S:%g%p')) END AS event_time FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1)) WHERE event_time IS NOT NULL),
     s AS (SELECT log_id, workflow, market, run_id, event_time, lead(moment) OVER w AS next_at, lead(event_time) OVER w AS archived_at
           FROM l WHERE event_type = 'workflow_start' WINDOW w AS (PARTITION BY workflow, market ORDER BY event_time, log_id)),
     r AS (SELECT s.log_id AS start_log_id, l.* FROM s JOIN l ON l.run_id = s.run_id AND l.moment < s.next_at),
     e AS (SELECT start_log_id, arg_max(status, moment) AS status, arg_max(event_time, moment) AS ended_at FROM r WHERE event_type = 'workflow_end' GROUP BY ALL),
     t AS (SELECT start_log_id, lower(table_name) AS t, arg_max(status, moment) AS s FROM r WHERE event_type = 'table_load' GROUP BY ALL),
     c AS (SELECT start_log_id, count(*) FILTER (WHERE s = 'R') AS tables_running, count(*) FILTER (WHERE s = 'E') AS tables_failed FROM t GROUP BY ALL)
SELECT s.log_id AS start_log_id, workflow, market, run_id AS batch_id, event_time AS started_at, archived_at,
       coalesce(e.status, 'R') AS status, ended_at, coalesce(tables_running, 0) AS tables_running, coalesce(tables_failed, 0) AS tables_failed
FROM s LEFT JOIN e ON e.start_log_id = s.log_id LEFT JOIN c ON c.start_log_id = s.log_id
WHERE archived_at IS NOT NULL
