SELECT site_no, reading_date, daily_volume, valid_lines FROM daily
