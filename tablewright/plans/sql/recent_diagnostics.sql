-- Runs with rows in the hour before the latest event time.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(event_time_text, '[A-Z][a-z]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}[AP]M') THEN timezone('UTC', try_strptime(event_time_text, '%b %d %Y %I:%M:%S:%g%p')) END AS event_time FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1)),
     w AS (SELECT * FROM l WHERE event_time > (SELECT max(event_time) FROM l) - INTERVAL 1 HOUR
                             AND event_time <= (SELECT max(event_time) FROM l))
SELECT run_id, arg_max(workflow, (event_time, log_id)) AS workflow, arg_max(resource, (event_time, log_id)) AS resource,
       arg_max(status, (event_time, log_id)) AS status, min(event_time) AS first_time, max(event_time) AS last_time
FROM w GROUP BY run_id
