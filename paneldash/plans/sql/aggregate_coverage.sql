SELECT e.code, count(p.entity_code) AS rows, min(p.period) AS first_period,
  max(p.period) AS last_period, count(DISTINCT p.entity_name) AS names,
  e.code IN (SELECT code FROM code_lists WHERE list_name = 'regional') AS is_regional,
  e.code IN (SELECT code FROM code_lists WHERE list_name = 'total') AS is_total
FROM excluded e LEFT JOIN panel p ON p.entity_code = e.code GROUP BY e.code
