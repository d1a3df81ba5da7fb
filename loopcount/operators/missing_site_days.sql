, bounds AS (SELECT min(reading_date) AS lo, max(reading_date) AS hi FROM valid),
sites AS (SELECT DISTINCT site_no FROM valid),
cal AS (
  SELECT s.site_no, CAST(g.d AS DATE) AS reading_date
  FROM sites s, bounds b, range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
)
SELECT c.site_no, c.reading_date FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.site_no = c.site_no AND v.reading_date = c.reading_date)
