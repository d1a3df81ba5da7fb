, seen AS (SELECT DISTINCT site_no FROM valid),
dict AS (SELECT site_no, count(*) AS n, bool_and(lon IS NOT NULL AND lat IS NOT NULL) AS ll FROM site_points GROUP BY site_no)
SELECT coalesce(s.site_no, d.site_no) AS site_no, s.site_no IS NOT NULL AS in_lines,
       CAST(coalesce(d.n, 0) AS INTEGER) AS dict_rows, coalesce(d.n = 1 AND d.ll, false) AS located
FROM seen s FULL OUTER JOIN dict d ON s.site_no = d.site_no
