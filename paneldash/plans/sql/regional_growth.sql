WITH g AS (
  SELECT region_label,
    coalesce(CAST(sum(CAST(value AS DECIMAL(38,6))) FILTER (WHERE period = 1986) AS DOUBLE), 0) AS start_value,
    coalesce(CAST(sum(CAST(value AS DECIMAL(38,6))) FILTER (WHERE period = 2019) AS DOUBLE), 0) AS end_value
  FROM regional GROUP BY region_label)
SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC, region_label) AS INTEGER) AS position,
  region_label, start_value, end_value, growth_pct
FROM (SELECT *, (end_value - start_value) / start_value * 100 AS growth_pct FROM g
      WHERE start_value > 0 AND end_value > 0)
