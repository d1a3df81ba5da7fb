SELECT line_id, slot::INTEGER AS slot, site_no, slot_start, v::INTEGER AS vehicle_count, raw AS raw_cell
FROM valid_cells
