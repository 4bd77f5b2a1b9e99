-- Row counts per table and run from the commit metrics.
SELECT table_name, run_id,
       CAST(sum(CASE operation WHEN 'WRITE' THEN coalesce(metrics['numOutputRows'], 0)
                               WHEN 'MERGE' THEN coalesce(metrics['numTargetRowsInserted'], 0) ELSE 0 END) AS BIGINT) AS inserted,
       CAST(sum(CASE operation WHEN 'MERGE' THEN coalesce(metrics['numTargetRowsUpdated'], 0)
                               WHEN 'UPDATE' THEN coalesce(metrics['numUpdatedRows'], 0) ELSE 0 END) AS BIGINT) AS updated,
       CAST(sum(CASE operation WHEN 'MERGE' THEN coalesce(metrics['numTargetRowsDeleted'], 0)
                               WHEN 'DELETE' THEN coalesce(metrics['numDeletedRows'], 0) ELSE 0 END) AS BIGINT) AS deleted,
       count(*) AS commits
FROM load_log WHERE operation IN ('WRITE', 'MERGE', 'UPDATE', 'DELETE')
GROUP BY table_name, run_id
