SELECT site_no || '-' || strftime(slot_start, '%Y-%m-%d') || '-' || hour(slot_start) || '-' || (minute(slot_start) // 15 + 1) AS slot_key,
       vehicle_count
FROM site_slot
