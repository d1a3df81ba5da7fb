SELECT site_no, reading_date, daily_volume,
       CAST(rank() OVER (PARTITION BY reading_date ORDER BY daily_volume) AS INTEGER) AS rank,
       percent_rank() OVER (PARTITION BY reading_date ORDER BY daily_volume) AS percent_rank
FROM daily
