SELECT site_no || '-' || strftime(slot_start, '%Y-%m-%d') || '-' || hour(slot_start) || '-' || (minute(slot_start) // 15 + 1) AS feature_id,
       slot_start AS "timestamp", site_no, {'lon': 50.0, 'lat': 50.0} AS location, vehicle_count,
       CAST(slot_start AS DATE) AS reading_date
FROM site_slot
