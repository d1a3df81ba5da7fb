, regions AS (
  SELECT site_no, CASE WHEN count(*) = 1 THEN max(region) END AS region FROM site_points GROUP BY site_no
), d AS (
  SELECT daily.site_no, reading_date, region, daily_volume FROM daily JOIN regions USING (site_no) WHERE region IS NOT NULL
)
SELECT site_no, reading_date, region, daily_volume,
       CAST(sum(daily_volume) OVER (PARTITION BY region, reading_date) AS BIGINT) AS region_volume,
       CASE WHEN sum(daily_volume) OVER (PARTITION BY region, reading_date) <> 0
            THEN daily_volume / sum(daily_volume) OVER (PARTITION BY region, reading_date) END AS share
FROM d
