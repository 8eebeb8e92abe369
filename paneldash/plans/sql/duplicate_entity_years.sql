SELECT file_name, entity_code, entity_name, period, count(*) AS lines,
  min(value) AS min_value, max(value) AS max_value, min(value) <> max(value) AS conflicting
FROM clean GROUP BY file_name, entity_code, entity_name, period HAVING count(*) >= 2
