SELECT a.site_no, a.reading_date, CAST(sum(b.daily_volume) AS BIGINT) AS volume_7d, CAST(count(*) AS INTEGER) AS days_7d
FROM daily a JOIN daily b ON a.site_no = b.site_no
  AND b.reading_date BETWEEN a.reading_date - 6 AND a.reading_date
GROUP BY a.site_no, a.reading_date
