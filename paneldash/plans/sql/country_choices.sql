SELECT CAST(row_number() OVER (ORDER BY entity_name) AS INTEGER) AS position, entity_name
FROM (SELECT DISTINCT entity_name FROM leaves WHERE entity_name IS NOT NULL)
