SELECT v.line_id, v.site_no, v.reading_date, v.detector,
       list(c.v::INTEGER ORDER BY c.slot) AS counts, v.cells_present::INTEGER AS cells_present
FROM valid v JOIN cellv c USING (line_id)
GROUP BY v.line_id, v.site_no, v.reading_date, v.detector, v.cells_present
