-- standalone
WITH RECURSIVE loc AS (
  SELECT site_no, max(lon) AS lon, max(lat) AS lat FROM site_points GROUP BY site_no
  HAVING count(*) = 1 AND max(lon) IS NOT NULL AND max(lat) IS NOT NULL
), edges AS (
  SELECT a.site_no AS src, b.site_no AS dst FROM loc a JOIN loc b ON a.site_no <> b.site_no
  WHERE 2 * 6371.0088 * asin(least(1.0, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 0.5
), reach(site_no, other) AS (
  SELECT site_no, site_no FROM loc
  UNION
  SELECT r.site_no, e.dst FROM reach r JOIN edges e ON r.other = e.src
), g AS (SELECT site_no, min(other) AS group_id FROM reach GROUP BY site_no)
SELECT site_no, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS INTEGER) AS group_size FROM g
