, loc AS (
  SELECT site_no, max(lon) AS lon, max(lat) AS lat FROM site_points GROUP BY site_no
  HAVING count(*) = 1 AND max(lon) IS NOT NULL AND max(lat) IS NOT NULL
)
SELECT CAST(floor(l.lon * 100) AS INTEGER) AS cell_x, CAST(floor(l.lat * 100) AS INTEGER) AS cell_y,
       date_trunc('hour', s.slot_start) AS hour_start, CAST(sum(s.vehicle_count) AS BIGINT) AS volume,
       CAST(count(DISTINCT s.site_no) AS INTEGER) AS sites
FROM site_slot s JOIN loc l USING (site_no) GROUP BY ALL
