-- standalone
SELECT site_no, reading_date, CAST(sum(vehicle_count) AS BIGINT) AS daily_volume, CAST(count(*) AS INTEGER) AS slots
FROM volume_features GROUP BY ALL
