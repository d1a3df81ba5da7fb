SELECT site_no, slot_start, vehicle_count FROM site_slot
