-- standalone
WITH t AS (
  SELECT DISTINCT site_no, trim(regexp_replace(approach, '\s+', ' ', 'g')) AS approach, lane_no, upper(movement) AS movement, link_id
  FROM lane_layouts
)
SELECT site_no, CAST(count(DISTINCT approach) AS INTEGER) AS approaches, CAST(count(*) AS INTEGER) AS lanes,
       CAST(count(*) FILTER (WHERE movement LIKE '%THRU%') AS INTEGER) AS through_lanes,
       CAST(count(DISTINCT link_id) AS INTEGER) AS links
FROM t GROUP BY site_no
