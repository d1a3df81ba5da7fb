-- standalone
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM load_log),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY run_id DESC) AS rn FROM runs)
SELECT r.file_name, r.run_id AS last_run_id, r.status, r.started_at, r.finished_at,
       CAST((SELECT count(*) FROM runs x WHERE x.file_name = r.file_name) AS INTEGER) AS attempts,
       (SELECT bool_or(x.status = 'SUCCEEDED') FROM runs x WHERE x.file_name = r.file_name) AS ever_succeeded
FROM ranked r WHERE rn = 1
