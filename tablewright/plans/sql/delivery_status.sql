-- Status of each expected file as of 2026-03-01, first matching rule wins.
WITH m AS (SELECT file_name, bool_or(stage = 'uploads') AS up, bool_or(stage = 'staged') AS st, bool_or(stage = 'processed') AS pr,
                  max(modified_at) FILTER (WHERE stage = 'staged') AS staged_at
           FROM file_manifest WHERE modified_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY file_name),
     j AS (SELECT e.file_name, e.event, e.expected_on, coalesce(m.up, false) AS up, coalesce(m.st, false) AS st,
                  coalesce(m.pr, false) AS pr, m.staged_at FROM expected_files e LEFT JOIN m USING (file_name)),
     s AS (SELECT file_name,
                  CASE WHEN event = 'upload' AND up THEN 'accepted'
                       WHEN event = 'outbound' AND st THEN 'completed'
                       WHEN NOT st AND NOT pr AND DATE '2026-03-01' >= expected_on + 7 THEN 'missing'
                       WHEN st AND NOT pr AND staged_at >= TIMESTAMPTZ '2026-02-22 00:00:00+00' THEN 'in_progress'
                       WHEN pr THEN 'already_processed'
                       WHEN st AND NOT pr THEN 'overdue'
                       ELSE 'no_action' END AS status FROM j)
SELECT file_name, status,
       CASE status WHEN 'accepted' THEN 'stage and hand off' WHEN 'completed' THEN 'move to processed' END AS next_step
FROM s
