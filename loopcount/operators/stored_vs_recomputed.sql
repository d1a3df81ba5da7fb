, recomputed AS (
  SELECT site_no || '-' || strftime(slot_start, '%Y-%m-%d') || '-' || hour(slot_start) || '-' || (minute(slot_start) // 15 + 1) AS feature_id,
         vehicle_count
  FROM site_slot
)
SELECT s.feature_id, s.site_no, s.vehicle_count AS stored_count, r.vehicle_count AS new_count,
       r.vehicle_count - s.vehicle_count AS diff
FROM volume_features s JOIN recomputed r USING (feature_id)
