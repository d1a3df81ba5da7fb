SELECT a.site_no, a.reading_date, a.daily_volume, b.daily_volume AS prev_volume,
       a.daily_volume - b.daily_volume AS change,
       CASE WHEN b.daily_volume <> 0 THEN a.daily_volume / b.daily_volume END AS ratio
FROM daily a JOIN daily b ON a.site_no = b.site_no AND b.reading_date = a.reading_date - 7
