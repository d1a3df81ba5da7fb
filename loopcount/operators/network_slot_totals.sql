SELECT slot_start, CAST(sum(vehicle_count) AS BIGINT) AS total_volume, count(DISTINCT site_no) AS sites
FROM site_slot GROUP BY slot_start
