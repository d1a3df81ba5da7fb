, counted AS (SELECT line_id, CAST(sum(v) AS BIGINT) AS counted_total FROM valid_cells GROUP BY line_id)
SELECT l.line_id, l.site_no, l.reading_date, CAST(trim(l.f[102]) AS BIGINT) AS declared_total, c.counted_total
FROM valid l JOIN counted c USING (line_id)
WHERE len(l.f) >= 102 AND regexp_full_match(trim(l.f[102]), '[0-9]+')
  AND CAST(trim(l.f[102]) AS BIGINT) <> c.counted_total
