-- standalone
WITH loc AS (
  SELECT site_no, max(lon) AS lon, max(lat) AS lat FROM site_points GROUP BY site_no
  HAVING count(*) = 1 AND max(lon) IS NOT NULL AND max(lat) IS NOT NULL
)
SELECT f.feature_id, f."timestamp", f.site_no,
       CASE WHEN l.site_no IS NOT NULL THEN {'lon': l.lon, 'lat': l.lat} ELSE f.location END AS location,
       f.vehicle_count, f.reading_date
FROM volume_features f LEFT JOIN loc l USING (site_no)
