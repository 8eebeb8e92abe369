SELECT file_name, line_no, entity_name, entity_code, region, segment, year_text, value_text FROM feed_text
