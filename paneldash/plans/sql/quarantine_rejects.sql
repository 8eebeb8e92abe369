SELECT file_name, line_no, year_text, value_text, reason FROM feed_outcome WHERE reason IS NOT NULL
