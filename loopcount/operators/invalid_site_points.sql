-- standalone
WITH g AS (
  SELECT site_no, count(*) > 1 AS duplicate, bool_or(lon IS NULL) AS missing_lon, bool_or(lat IS NULL) AS missing_lat,
         coalesce(bool_or(abs(lon) > 180 OR abs(lat) > 90), false) AS out_of_range
  FROM site_points GROUP BY site_no
)
SELECT site_no, 'duplicate' AS problem FROM g WHERE duplicate
UNION ALL SELECT site_no, 'missing_lon' FROM g WHERE missing_lon
UNION ALL SELECT site_no, 'missing_lat' FROM g WHERE missing_lat
UNION ALL SELECT site_no, 'out_of_range' FROM g WHERE out_of_range
