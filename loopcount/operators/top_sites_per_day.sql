SELECT * FROM (
  SELECT reading_date,
         CAST(row_number() OVER (PARTITION BY reading_date ORDER BY daily_volume DESC, site_no ASC) AS INTEGER) AS rank,
         site_no, daily_volume
  FROM daily
) WHERE rank <= 10
