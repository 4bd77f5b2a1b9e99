-- Twenty newest runs started in the week before 2026-07-01, or a note when there are none.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(event_time_text, '[A-Z][a-z]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}[AP]M') THEN timezone('UTC', try_strptime(event_time_text, '%b %d %Y %I:%M:%S:%g%p')) END AS event_time FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1)),
     s AS (SELECT run_id, min(event_time) AS started_at FROM l
           WHERE event_type = 'workflow_start' AND event_time >= TIMESTAMPTZ '2026-06-24 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-07-01 00:00:00+00'
           GROUP BY run_id),
     p AS (SELECT run_id, arg_max(workflow, (event_time, log_id)) AS workflow,
                  arg_max(level, CASE level WHEN 'ERROR' THEN 3 WHEN 'WARN' THEN 2 WHEN 'INFO' THEN 1 END) AS level,
                  arg_max(error_code, (event_time, log_id)) FILTER (WHERE error_code IS NOT NULL) AS error_code
           FROM l GROUP BY run_id),
     t AS (SELECT CAST(row_number() OVER (ORDER BY s.started_at DESC, s.run_id) AS INTEGER) AS position,
                  s.run_id, p.workflow, p.level, p.error_code, s.started_at, CAST(NULL AS VARCHAR) AS note
           FROM s JOIN p USING (run_id) ORDER BY s.started_at DESC, s.run_id LIMIT 20)
SELECT * FROM t
UNION ALL
SELECT 0, NULL, NULL, NULL, NULL, NULL, 'no runs in the last 7 days' WHERE NOT EXISTS (SELECT 1 FROM s)
