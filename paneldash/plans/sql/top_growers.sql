WITH e AS (
  SELECT entity_code, entity_name, max(value) FILTER (WHERE period = 1986) AS start_value,
    max(value) FILTER (WHERE period = 2019) AS end_value
  FROM leaves GROUP BY entity_code, entity_name)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC, entity_name ASC NULLS LAST,
      entity_code ASC NULLS LAST) AS INTEGER) AS position,
    entity_code, entity_name, start_value, end_value, growth_pct
  FROM (SELECT *, (end_value - start_value) / start_value * 100 AS growth_pct FROM e
        WHERE start_value IS NOT NULL AND end_value IS NOT NULL))
WHERE position <= 10
