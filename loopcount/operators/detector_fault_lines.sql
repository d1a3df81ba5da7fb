, bad AS (
  SELECT line_id, slot, slot - row_number() OVER (PARTITION BY line_id ORDER BY slot) AS grp
  FROM valid_cells WHERE kind IN ('a', 'e', 'f')
), islands AS (
  SELECT line_id, min(slot) AS start, count(*) AS len FROM bad GROUP BY line_id, grp
), best AS (
  SELECT line_id, start, len,
         row_number() OVER (PARTITION BY line_id ORDER BY len DESC, start ASC) AS rn
  FROM islands
), kinds AS (
  SELECT line_id, count(*) FILTER (WHERE kind = 'f') AS faulty,
         count(*) FILTER (WHERE kind IN ('a', 'e')) AS missing
  FROM valid_cells GROUP BY line_id
)
SELECT v.line_id, v.site_no, v.reading_date, v.detector, k.faulty::INTEGER AS faulty,
       k.missing::INTEGER AS missing, b.len::INTEGER AS longest_gap, b.start::INTEGER AS gap_start
FROM valid v JOIN kinds k USING (line_id) JOIN best b USING (line_id)
WHERE b.rn = 1
