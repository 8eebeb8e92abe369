WITH landed AS (SELECT file_name, line_no, count(*) AS copies FROM gdp_feed GROUP BY file_name, line_no),
per_file AS (SELECT file_name, count(*) AS actual_rows, bool_or(copies > 1) AS loaded_twice
             FROM landed GROUP BY file_name)
SELECT coalesce(m.file_name, p.file_name) AS file_name, m.received_at, m.declared_rows,
  coalesce(p.actual_rows, 0) AS actual_rows, coalesce(p.loaded_twice, false) AS loaded_twice,
  CASE WHEN m.file_name IS NULL THEN 'unregistered'
       WHEN coalesce(p.actual_rows, 0) = 0 THEN 'missing'
       WHEN m.declared_rows IS NULL THEN 'undeclared'
       WHEN m.declared_rows <> coalesce(p.actual_rows, 0) THEN 'mismatch'
       ELSE 'ok' END AS status
FROM manifest m FULL OUTER JOIN per_file p ON m.file_name = p.file_name
