SELECT line_id, file_name, line_no, value, reason, bad_field::INTEGER AS bad_field
FROM judged WHERE reason IS NOT NULL
