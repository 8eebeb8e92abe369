SELECT period, segment, CAST(pos AS INTEGER) AS position, entity_name, entity_code, value
FROM (SELECT *, row_number() OVER (PARTITION BY period, segment ORDER BY value DESC,
        entity_name ASC NULLS LAST, entity_code ASC NULLS LAST) AS pos FROM detail)
WHERE pos <= 10
