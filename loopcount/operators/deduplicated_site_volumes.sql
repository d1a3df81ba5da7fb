, ranked AS (
  SELECT line_id, detector,
         row_number() OVER (PARTITION BY site_no, reading_date, detector
                            ORDER BY received_at DESC, line_no DESC, line_id DESC) AS rn
  FROM valid
)
SELECT c.site_no, c.slot_start, CAST(sum(c.v) AS BIGINT) AS vehicle_count
FROM valid_cells c JOIN ranked r USING (line_id)
WHERE r.detector IS NULL OR r.rn = 1
GROUP BY c.site_no, c.slot_start
