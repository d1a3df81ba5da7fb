SELECT v.site_no, v.reading_date, v.detector, count(DISTINCT v.line_id) AS lines,
       CAST(sum(c.v) AS BIGINT) AS volume
FROM valid v JOIN cellv c USING (line_id)
GROUP BY v.site_no, v.reading_date, v.detector
