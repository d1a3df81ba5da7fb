-- standalone
WITH loc AS (
  SELECT site_no, max(lon) AS lon, max(lat) AS lat FROM site_points GROUP BY site_no
  HAVING count(*) = 1 AND max(lon) IS NOT NULL AND max(lat) IS NOT NULL
), pairs AS (
  SELECT a.site_no, b.site_no AS neighbour,
         2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM loc a JOIN loc b ON a.site_no <> b.site_no
)
SELECT site_no, CAST(rank AS INTEGER) AS rank, neighbour, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY site_no ORDER BY distance_km, neighbour) AS rank FROM pairs
) WHERE rank <= 3
