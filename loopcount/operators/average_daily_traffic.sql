SELECT site_no, CAST(count(*) AS INTEGER) AS days, avg(daily_volume) AS adt,
       avg(daily_volume) FILTER (WHERE isodow(reading_date) <= 5) AS weekday_adt,
       avg(daily_volume) FILTER (WHERE isodow(reading_date) > 5) AS weekend_adt
FROM daily GROUP BY site_no
