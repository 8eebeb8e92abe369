SELECT entity_code, entity_name, period, file_name AS new_file_name, line_no AS new_line_no,
  old_file_name, old_value, value AS new_value, (value - old_value) / old_value * 100 AS change_pct
FROM (SELECT *, lag(value) OVER w AS old_value, lag(file_name) OVER w AS old_file_name,
             row_number() OVER w AS rn
      FROM registered
      WINDOW w AS (PARTITION BY entity_code, entity_name, period ORDER BY received_at, file_name, line_no))
WHERE rn > 1
