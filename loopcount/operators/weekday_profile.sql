SELECT site_no, CAST(hour(slot_start) * 4 + minute(slot_start) // 15 AS INTEGER) AS slot,
       CAST(count(*) AS INTEGER) AS weekdays, avg(vehicle_count) AS mean_volume
FROM site_slot WHERE isodow(CAST(slot_start AS DATE)) <= 5
GROUP BY ALL
