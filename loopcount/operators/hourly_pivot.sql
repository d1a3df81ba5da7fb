SELECT site_no, CAST(slot_start AS DATE) AS reading_date,
       CAST(sum(CASE WHEN hour(slot_start) = 0 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h00,
       CAST(sum(CASE WHEN hour(slot_start) = 1 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h01,
       CAST(sum(CASE WHEN hour(slot_start) = 2 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h02,
       CAST(sum(CASE WHEN hour(slot_start) = 3 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h03,
       CAST(sum(CASE WHEN hour(slot_start) = 4 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h04,
       CAST(sum(CASE WHEN hour(slot_start) = 5 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h05,
       CAST(sum(CASE WHEN hour(slot_start) = 6 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h06,
       CAST(sum(CASE WHEN hour(slot_start) = 7 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h07,
       CAST(sum(CASE WHEN hour(slot_start) = 8 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h08,
       CAST(sum(CASE WHEN hour(slot_start) = 9 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h09,
       CAST(sum(CASE WHEN hour(slot_start) = 10 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h10,
       CAST(sum(CASE WHEN hour(slot_start) = 11 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h11,
       CAST(sum(CASE WHEN hour(slot_start) = 12 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h12,
       CAST(sum(CASE WHEN hour(slot_start) = 13 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h13,
       CAST(sum(CASE WHEN hour(slot_start) = 14 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h14,
       CAST(sum(CASE WHEN hour(slot_start) = 15 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h15,
       CAST(sum(CASE WHEN hour(slot_start) = 16 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h16,
       CAST(sum(CASE WHEN hour(slot_start) = 17 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h17,
       CAST(sum(CASE WHEN hour(slot_start) = 18 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h18,
       CAST(sum(CASE WHEN hour(slot_start) = 19 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h19,
       CAST(sum(CASE WHEN hour(slot_start) = 20 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h20,
       CAST(sum(CASE WHEN hour(slot_start) = 21 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h21,
       CAST(sum(CASE WHEN hour(slot_start) = 22 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h22,
       CAST(sum(CASE WHEN hour(slot_start) = 23 THEN vehicle_count ELSE 0 END) AS BIGINT) AS h23,
       CAST(sum(vehicle_count) AS BIGINT) AS day_total
FROM site_slot GROUP BY site_no, CAST(slot_start AS DATE)
