-- standalone
WITH files AS (
  SELECT file_name, min(received_at) AS first_received_at, count(*) AS lines FROM reading_lines GROUP BY file_name
), last AS (
  SELECT file_name, status FROM (
    SELECT file_name, status, row_number() OVER (PARTITION BY file_name ORDER BY run_id DESC) AS rn FROM load_log
  ) WHERE rn = 1
)
SELECT f.file_name, CASE WHEN l.status IS NULL THEN 'never_run' ELSE lower(l.status) END AS state,
       f.first_received_at, f.lines
FROM files f LEFT JOIN last l USING (file_name)
WHERE NOT EXISTS (SELECT 1 FROM load_log g WHERE g.file_name = f.file_name AND g.status = 'SUCCEEDED')
