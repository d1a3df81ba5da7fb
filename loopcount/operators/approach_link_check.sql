-- standalone
WITH t AS (
  SELECT DISTINCT site_no, trim(regexp_replace(approach, '\s+', ' ', 'g')) AS approach, lane_no, upper(movement) AS movement, link_id
  FROM lane_layouts
), g AS (
  SELECT site_no, approach, CAST(count(DISTINCT link_id) AS INTEGER) AS links,
         CAST(count(*) FILTER (WHERE link_id IS NULL) AS INTEGER) AS null_links,
         CAST(count(*) AS INTEGER) AS lanes,
         list_sort(list(lane_no)) = list_sort(CAST(range(1, count(*) + 1) AS INTEGER[])) AS lanes_ok
  FROM t GROUP BY site_no, approach
)
SELECT site_no, approach, links, null_links, lanes, coalesce(lanes_ok, false) AS lanes_ok,
       links = 1 AND null_links = 0 AND coalesce(lanes_ok, false) AS ok
FROM g
