SELECT reading_date, CAST(CAST(received_at AS DATE) - reading_date AS INTEGER) AS lag_days,
       count(*) AS lines, count(DISTINCT site_no) AS sites
FROM valid GROUP BY ALL
