, allp AS (
  SELECT r.file_name, r.received_at,
         CASE WHEN trim(r.value) = '' THEN 'blank' WHEN j.reason IS NOT NULL THEN 'invalid' ELSE 'valid' END AS status,
         j.site_no, j.reading_date
  FROM reading_lines r LEFT JOIN judged j USING (line_id)
)
SELECT file_name, received_at, count(*) AS lines,
       count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'invalid') AS invalid,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(DISTINCT site_no) FILTER (WHERE status = 'valid') AS sites,
       min(reading_date) FILTER (WHERE status = 'valid') AS first_date,
       max(reading_date) FILTER (WHERE status = 'valid') AS last_date
FROM allp GROUP BY file_name, received_at
