, regions AS (
  SELECT site_no, CASE WHEN count(*) = 1 THEN max(region) END AS region FROM site_points GROUP BY site_no
), hourly AS (
  SELECT h.site_no, r.region, date_trunc('hour', h.slot_start) AS hour_start, sum(h.vehicle_count) AS v
  FROM site_slot h LEFT JOIN regions r USING (site_no) GROUP BY ALL
)
SELECT 'site' AS level, region, site_no, hour_start, CAST(v AS BIGINT) AS volume FROM hourly
UNION ALL
SELECT 'region', region, NULL, hour_start, CAST(sum(v) AS BIGINT) FROM hourly GROUP BY region, hour_start
UNION ALL
SELECT 'all', NULL, NULL, hour_start, CAST(sum(v) AS BIGINT) FROM hourly GROUP BY hour_start
