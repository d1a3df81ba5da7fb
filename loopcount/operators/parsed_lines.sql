-- Parsed count lines in DuckDB, one row per cell: a second, independent
-- statement of the line rules, used to check the Spark plans.
-- Defines: src (non-blank lines), cellv (96 rows per line with cleaned v,
-- null when bad), judged (line-level reason), valid (valid lines) and
-- valid_cells (cells of valid lines).
WITH src AS (
  SELECT line_id, file_name, line_no, received_at, value,
         string_split(replace(value, '"', ''), ',') AS f
  FROM reading_lines
  WHERE trim(value) <> ''
),
cellv AS (
  SELECT s.line_id, g.slot, s.f[g.slot + 4] AS raw, trim(s.f[g.slot + 4]) AS t,
         CASE
           WHEN s.f[g.slot + 4] IS NULL THEN 'a'
           WHEN trim(s.f[g.slot + 4]) = '' THEN 'e'
           WHEN starts_with(trim(s.f[g.slot + 4]), '-') THEN 'f'
           ELSE 'v'
         END AS kind,
         CASE
           WHEN s.f[g.slot + 4] IS NULL OR trim(s.f[g.slot + 4]) = ''
                OR starts_with(trim(s.f[g.slot + 4]), '-') THEN 0
           WHEN regexp_full_match(trim(s.f[g.slot + 4]), '\+?[0-9]+')
                AND length(ltrim(ltrim(trim(s.f[g.slot + 4]), '+'), '0')) <= 10
                AND CAST(coalesce(nullif(ltrim(ltrim(trim(s.f[g.slot + 4]), '+'), '0'), ''), '0') AS BIGINT) <= 2147483647
             THEN CAST(coalesce(nullif(ltrim(ltrim(trim(s.f[g.slot + 4]), '+'), '0'), ''), '0') AS BIGINT)
         END AS v
  FROM src s CROSS JOIN range(96) AS g(slot)
),
lines AS (
  SELECT s.*, len(f) AS nf, f[1] AS site_no,
         regexp_extract(f[2], '^(\S*)', 1) AS tok,
         CASE WHEN len(f) >= 3 THEN trim(f[3]) END AS detector,
         least(greatest(len(f) - 3, 0), 96) AS cells_present
  FROM src s
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(tok, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN CAST(try_strptime(tok, '%Y-%m-%d') AS DATE) END AS reading_date
  FROM lines
),
badcell AS (
  SELECT line_id, min(slot) + 3 AS bad_field FROM cellv WHERE v IS NULL GROUP BY line_id
),
judged AS (
  SELECT d.*, CASE WHEN d.nf >= 2 AND d.reading_date IS NOT NULL THEN b.bad_field END AS bad_field,
         CASE WHEN d.nf < 2 THEN 'too_few_fields'
              WHEN d.reading_date IS NULL THEN 'bad_date'
              WHEN b.bad_field IS NOT NULL THEN 'bad_cell' END AS reason
  FROM dated d LEFT JOIN badcell b USING (line_id)
),
valid AS (SELECT * FROM judged WHERE reason IS NULL),
valid_cells AS (
  SELECT c.line_id, c.slot, c.raw, c.t, c.kind, c.v, l.site_no, l.reading_date, l.detector,
         l.file_name, l.received_at, l.line_no,
         CAST(l.reading_date AS TIMESTAMP) + c.slot * INTERVAL 15 MINUTE AS slot_start
  FROM cellv c JOIN valid l USING (line_id)
),
site_slot AS (
  SELECT site_no, slot_start, CAST(sum(v) AS BIGINT) AS vehicle_count
  FROM valid_cells GROUP BY site_no, slot_start
),
daily AS (
  SELECT v.site_no, v.reading_date, d.daily_volume, v.valid_lines
  FROM (SELECT site_no, reading_date, count(*) AS valid_lines FROM valid GROUP BY ALL) v
  JOIN (SELECT site_no, reading_date, CAST(sum(v) AS BIGINT) AS daily_volume FROM valid_cells GROUP BY ALL) d
  USING (site_no, reading_date)
)
