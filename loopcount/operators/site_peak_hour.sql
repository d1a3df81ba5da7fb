, w AS (
  SELECT site_no, CAST(slot_start AS DATE) AS reading_date, slot_start,
         hour(slot_start) * 4 + minute(slot_start) // 15 AS slot,
         sum(vehicle_count) OVER (PARTITION BY site_no, CAST(slot_start AS DATE) ORDER BY slot_start
                                  ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS v,
         max(vehicle_count) OVER (PARTITION BY site_no, CAST(slot_start AS DATE) ORDER BY slot_start
                                  ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS q
  FROM site_slot
), best AS (
  SELECT *, row_number() OVER (PARTITION BY site_no, reading_date ORDER BY v DESC, slot ASC) AS rn
  FROM w WHERE slot <= 92
)
SELECT site_no, reading_date, slot_start AS peak_start, CAST(v AS BIGINT) AS peak_volume,
       CASE WHEN v > 0 THEN v / (4.0 * q) END AS peak_hour_factor
FROM best WHERE rn = 1
