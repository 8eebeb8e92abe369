SELECT 'name' AS kind, entity_name AS subject,
  count(DISTINCT entity_code) + max(CASE WHEN entity_code IS NULL THEN 1 ELSE 0 END) AS variants,
  count(*) AS rows
FROM panel WHERE entity_name IS NOT NULL GROUP BY entity_name
HAVING count(DISTINCT entity_code) + max(CASE WHEN entity_code IS NULL THEN 1 ELSE 0 END) >= 2
UNION ALL
SELECT 'code', entity_code, count(DISTINCT entity_name), count(*)
FROM panel WHERE entity_code IS NOT NULL GROUP BY entity_code HAVING count(DISTINCT entity_name) >= 2
