SELECT entity_code, entity_name,
  list_sort(list_distinct(list(segment) FILTER (WHERE segment IS NOT NULL))) AS segments,
  bool_or(segment IS NULL) AS has_missing, count(*) AS rows
FROM leaves GROUP BY entity_code, entity_name
HAVING count(DISTINCT segment) + max(CASE WHEN segment IS NULL THEN 1 ELSE 0 END) >= 2
