SELECT line_id, src_property, load_date, raw_line, reason, bad_value
FROM (${checked_lines}) WHERE reason IS NOT NULL
