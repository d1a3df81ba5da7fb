SELECT site_no, date_trunc('hour', slot_start) AS hour_start, CAST(sum(vehicle_count) AS BIGINT) AS hourly_volume
FROM site_slot GROUP BY ALL
