, typed AS (
  SELECT *, CASE WHEN isodow(reading_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type FROM daily
), med AS (
  SELECT site_no, day_type, median(daily_volume) AS median FROM typed GROUP BY ALL
), mad AS (
  SELECT t.site_no, t.day_type, median(abs(t.daily_volume - m.median)) AS mad
  FROM typed t JOIN med m USING (site_no, day_type) GROUP BY ALL
)
SELECT t.site_no, t.reading_date, t.day_type, t.daily_volume, CAST(m.median AS DOUBLE) AS median,
       0.6745 * (t.daily_volume - m.median) / d.mad AS robust_z
FROM typed t JOIN med m USING (site_no, day_type) JOIN mad d USING (site_no, day_type)
WHERE d.mad > 0 AND abs(0.6745 * (t.daily_volume - m.median) / d.mad) > 3.5
