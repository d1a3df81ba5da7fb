-- standalone
SELECT DISTINCT site_no, trim(regexp_replace(approach, '\s+', ' ', 'g')) AS approach, CAST(lane_no AS INTEGER) AS lane_no,
       upper(movement) AS movement, CAST(link_id AS BIGINT) AS link_id
FROM lane_layouts
