, per_line AS (
  SELECT line_id, count(*) FILTER (WHERE kind IN ('a', 'e')) AS m, count(*) FILTER (WHERE kind = 'f') AS f
  FROM valid_cells GROUP BY line_id
)
SELECT v.site_no, v.reading_date, count(*) AS lines, count(DISTINCT v.detector) AS detectors,
       CAST(sum(p.m) AS BIGINT) AS missing, CAST(sum(p.f) AS BIGINT) AS faulty,
       1 - (sum(p.m) + sum(p.f)) / (96.0 * count(*)) AS completeness
FROM valid v JOIN per_line p USING (line_id)
GROUP BY v.site_no, v.reading_date
