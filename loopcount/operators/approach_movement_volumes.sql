, layout AS (
  SELECT DISTINCT site_no, trim(regexp_replace(approach, '\s+', ' ', 'g')) AS approach, lane_no, upper(movement) AS movement
  FROM lane_layouts
), lanes AS (
  SELECT site_no, trim(detector) AS detector, trim(regexp_replace(approach, '\s+', ' ', 'g')) AS approach, lane_no FROM detector_lanes
), named AS (
  SELECT line_id,
         (SELECT CASE WHEN count(DISTINCT approach) = 1 THEN min(approach) END FROM lanes l
          WHERE l.site_no = v.site_no AND l.detector = v.detector) AS approach,
         (SELECT CASE WHEN count(DISTINCT movement) = 1 THEN min(movement) END FROM lanes l JOIN layout USING (site_no, approach, lane_no)
          WHERE l.site_no = v.site_no AND l.detector = v.detector) AS movement
  FROM valid v
)
SELECT site_no, approach, movement, date_trunc('hour', slot_start) AS hour_start, CAST(sum(v) AS BIGINT) AS volume
FROM valid_cells JOIN named USING (line_id) GROUP BY ALL
