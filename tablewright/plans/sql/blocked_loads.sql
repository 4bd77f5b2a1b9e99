-- For tables loaded by runs without an end, the latest such run and its open reads.
WITH l AS (SELECT *, CASE WHEN regexp_full_match(event_time_text, '[A-Z][a-z]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}[AP]M') THEN timezone('UTC', try_strptime(event_time_text, '%b %d %Y %I:%M:%S:%g%p')) END AS event_time FROM (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1)),
     running AS (SELECT * FROM l WHERE run_id NOT IN (SELECT run_id FROM l WHERE event_type = 'workflow_end')),
     st AS (SELECT run_id, max(event_time) AS started FROM running WHERE event_type = 'workflow_start' GROUP BY run_id),
     ld AS (SELECT DISTINCT market, lower(table_name) AS table_name, run_id FROM running WHERE event_type = 'table_load'),
     pick AS (SELECT ld.market, ld.table_name, ld.run_id FROM ld LEFT JOIN st USING (run_id)
              QUALIFY row_number() OVER (PARTITION BY ld.market, ld.table_name ORDER BY st.started DESC NULLS LAST, ld.run_id DESC) = 1),
     rd AS (SELECT run_id, lower(table_name) AS table_name,
                   count(*) FILTER (WHERE status = 'R') - count(*) FILTER (WHERE status = 'S') AS open_reads
            FROM running WHERE event_type = 'consumer_read' GROUP BY ALL)
SELECT pick.market, pick.table_name, pick.run_id, CAST(greatest(coalesce(rd.open_reads, 0), 0) AS BIGINT) AS running_reads
FROM pick LEFT JOIN rd ON rd.run_id = pick.run_id AND rd.table_name = pick.table_name
