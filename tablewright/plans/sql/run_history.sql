-- One row per run from its timed log rows.
WITH l AS (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(event_time_text, '[A-Z][a-z]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}[AP]M') THEN timezone('UTC', try_strptime(event_time_text, '%b %d %Y %I:%M:%S:%g%p')) END AS event_time FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1)) WHERE event_time IS NOT NULL),
     r AS (SELECT run_id, arg_max(workflow, (event_time, log_id)) AS workflow, arg_max(market, (event_time, log_id)) AS market,
                  min(event_time) AS started_at, max(event_time) FILTER (WHERE event_type = 'workflow_end') AS ended_at,
                  arg_max(status, (event_time, log_id)) AS last_status,
                  count(DISTINCT table_name) FILTER (WHERE event_type = 'table_load' AND status = 'S') AS tables_loaded
           FROM l GROUP BY run_id)
SELECT run_id, workflow, market, started_at, ended_at, last_status,
       CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS duration_seconds, tables_loaded
FROM r
