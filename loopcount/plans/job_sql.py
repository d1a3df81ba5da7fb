"""Reference statements in DuckDB's dialect for the named jobs of ``job_catalog``."""

from __future__ import annotations

from ..operators.reference_sql import statement

_PRELUDE = statement("site_slot_volumes").rsplit("SELECT site_no, slot_start, vehicle_count FROM site_slot", 1)[0]

_BATCH = """
, batch AS (
  SELECT site_no || '-' || strftime(slot_start, '%Y-%m-%d') || '-' || hour(slot_start) || '-' || (minute(slot_start) // 15 + 1) AS feature_id,
         slot_start AS "timestamp", site_no, {'lon': 50.0, 'lat': 50.0} AS location, vehicle_count,
         CAST(slot_start AS DATE) AS reading_date
  FROM site_slot
), loc AS (
  SELECT site_no, max(lon) AS lon, max(lat) AS lat FROM site_points GROUP BY site_no
  HAVING count(*) = 1 AND max(lon) IS NOT NULL AND max(lat) IS NOT NULL
), located AS (
  SELECT b.feature_id, b."timestamp", b.site_no,
         CASE WHEN l.site_no IS NOT NULL THEN {'lon': l.lon, 'lat': l.lat} ELSE b.location END AS location,
         b.vehicle_count, b.reading_date
  FROM batch b LEFT JOIN loc l USING (site_no)
)
"""

#: The features of all lines, as the relation ``batch``.
FEATURE_BATCH = _PRELUDE + _BATCH

STORED_FEATURES = "SELECT * FROM volume_features"

FEATURE_LOAD_JOB = _PRELUDE + _BATCH + """
SELECT * FROM batch
UNION ALL SELECT * FROM volume_features WHERE feature_id NOT IN (SELECT feature_id FROM batch)
"""

LOCATED_FEATURE_LOAD_JOB = _PRELUDE + _BATCH + """
SELECT * FROM located
UNION ALL SELECT * FROM volume_features WHERE feature_id NOT IN (SELECT feature_id FROM located)
"""

UPSERT_FEATURES = _PRELUDE + _BATCH + """
, b AS (SELECT * FROM batch WHERE reading_date BETWEEN DATE '2024-03-04' AND DATE '2024-03-06')
SELECT *, (SELECT count(*) FROM b) AS loaded FROM (
  SELECT * FROM b
  UNION ALL SELECT * FROM volume_features WHERE feature_id NOT IN (SELECT feature_id FROM b)
)
"""

RELOAD_LATE_DATES = _PRELUDE + _BATCH + """
, late AS (
  SELECT DISTINCT reading_date FROM valid
  WHERE received_at >= TIMESTAMP '2024-04-01 00:00:00' AND CAST(received_at AS DATE) - reading_date >= 2
)
SELECT * FROM (
  SELECT * FROM batch
  UNION ALL SELECT * FROM volume_features WHERE feature_id NOT IN (SELECT feature_id FROM batch)
) WHERE reading_date IN (SELECT reading_date FROM late)
"""

RESTART_FEATURE_LOAD = _PRELUDE + _BATCH + """
, pending AS (
  SELECT DISTINCT file_name FROM reading_lines
  WHERE file_name NOT IN (SELECT file_name FROM load_log WHERE status = 'SUCCEEDED')
), touched AS (
  SELECT DISTINCT site_no, reading_date FROM valid WHERE file_name IN (SELECT file_name FROM pending)
), b AS (
  SELECT l.* FROM located l JOIN touched t USING (site_no, reading_date)
)
SELECT * FROM b
UNION ALL SELECT * FROM volume_features WHERE feature_id NOT IN (SELECT feature_id FROM b)
"""

_KEYS = _PRELUDE + """
, keyed AS (
  SELECT site_no || '-' || strftime(slot_start, '%Y-%m-%d') || '-' || hour(slot_start) || '-' || (minute(slot_start) // 15 + 1) AS k,
         vehicle_count FROM site_slot
)
"""

VOLUME_TEXT_JOB = _KEYS + "SELECT '(' || k || ',' || vehicle_count || ')' AS line FROM keyed"

VOLUME_SORTED_TSV_JOB = _KEYS + """
SELECT row_number() OVER (ORDER BY k COLLATE "binary") AS position, k || chr(9) || vehicle_count AS line FROM keyed
"""

WITHDRAW_DELIVERIES_JOB = _PRELUDE + _BATCH + """
, gone AS (SELECT DISTINCT site_no, reading_date FROM valid WHERE CAST(received_at AS DATE) = DATE '2024-03-20'),
left_over AS (
  SELECT site_no, slot_start, CAST(sum(v) AS BIGINT) AS n FROM valid_cells
  WHERE CAST(received_at AS DATE) <> DATE '2024-03-20' GROUP BY ALL
),
loaded AS (
  SELECT * FROM batch
  UNION ALL SELECT * FROM volume_features WHERE feature_id NOT IN (SELECT feature_id FROM batch)
)
SELECT l.* REPLACE (CASE WHEN g.site_no IS NULL THEN l.vehicle_count ELSE o.n END AS vehicle_count)
FROM loaded l LEFT JOIN gone g ON g.site_no = l.site_no AND g.reading_date = l.reading_date AND l.feature_id IN (SELECT feature_id FROM batch)
LEFT JOIN left_over o ON o.site_no = l.site_no AND o.slot_start = l."timestamp"
WHERE g.site_no IS NULL OR o.n IS NOT NULL
"""

REPLACE_FEATURE_TABLE_JOB = _PRELUDE + _BATCH + """
, strict AS (SELECT count(*) = 0 AS passed FROM judged WHERE reason IS NOT NULL)
SELECT 1 AS after_load, v.* FROM volume_features v, strict WHERE NOT passed
UNION ALL SELECT 1, b.* FROM batch b, strict WHERE passed
UNION ALL SELECT 2, * FROM batch
"""

FEATURE_HISTORY_JOB = _PRELUDE + """
, delivered AS (
  SELECT site_no, slot_start, CAST(received_at AS DATE) AS known_from, sum(v) AS v FROM valid_cells GROUP BY ALL
), known AS (
  SELECT *, CAST(sum(v) OVER (PARTITION BY site_no, slot_start ORDER BY known_from) AS BIGINT) AS vehicle_count FROM delivered
), compared AS (
  SELECT *, lag(vehicle_count) OVER (PARTITION BY site_no, slot_start ORDER BY known_from) AS before FROM known
)
SELECT site_no || '-' || strftime(slot_start, '%Y-%m-%d') || '-' || hour(slot_start) || '-' || (minute(slot_start) // 15 + 1) AS feature_id,
       slot_start AS "timestamp", site_no, vehicle_count, known_from,
       lead(known_from) OVER (PARTITION BY site_no, slot_start ORDER BY known_from) AS known_until
FROM compared WHERE before IS NULL OR before <> vehicle_count
"""

STATEMENTS = {
    "open_feature_table": STORED_FEATURES,
    "ensure_feature_table": STORED_FEATURES,
    "compact_feature_table": STORED_FEATURES,
    "upsert_features": UPSERT_FEATURES,
    "feature_load_job": FEATURE_LOAD_JOB,
    "located_feature_load_job": LOCATED_FEATURE_LOAD_JOB,
    "restart_feature_load": RESTART_FEATURE_LOAD,
    "reload_late_dates": RELOAD_LATE_DATES,
    "volume_text_job": VOLUME_TEXT_JOB,
    "volume_sorted_tsv_job": VOLUME_SORTED_TSV_JOB,
    "withdraw_deliveries_job": WITHDRAW_DELIVERIES_JOB,
    "replace_feature_table_job": REPLACE_FEATURE_TABLE_JOB,
    "feature_history_job": FEATURE_HISTORY_JOB,
}
