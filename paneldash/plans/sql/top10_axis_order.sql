SELECT period, entity_name, avg(value) AS mean_value,
  CAST(row_number() OVER (PARTITION BY period ORDER BY avg(value), entity_name) AS INTEGER) AS axis_position
FROM top10 WHERE entity_name IS NOT NULL GROUP BY period, entity_name
