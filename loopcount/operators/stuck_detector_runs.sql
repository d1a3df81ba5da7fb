, islands AS (
  SELECT line_id, v, slot - row_number() OVER (PARTITION BY line_id, v ORDER BY slot) AS grp, slot
  FROM valid_cells
), runs AS (
  SELECT line_id, v, min(slot) AS start_slot, count(*) AS run_length FROM islands GROUP BY line_id, v, grp
)
SELECT r.line_id, r.start_slot::INTEGER AS start_slot, l.site_no, l.reading_date, l.detector,
       r.run_length::INTEGER AS run_length, r.v::INTEGER AS value
FROM runs r JOIN valid l USING (line_id)
WHERE r.v > 0 AND r.run_length >= 8
