-- standalone
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files, min(line_id) AS first_line_id
FROM reading_lines WHERE trim(value) <> ''
GROUP BY value HAVING count(*) > 1
