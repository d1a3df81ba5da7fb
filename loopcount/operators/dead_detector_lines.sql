, zero AS (
  SELECT line_id FROM valid_cells GROUP BY line_id
  HAVING bool_and(kind = 'v') AND sum(v) = 0 AND count(*) = 96
)
SELECT l.line_id, l.site_no, l.reading_date, l.detector, d.daily_volume AS site_volume
FROM zero z JOIN valid l USING (line_id)
JOIN daily d ON d.site_no = l.site_no AND d.reading_date = l.reading_date
WHERE d.daily_volume > 0
