WITH g AS (
  SELECT *, max(growth_rate) OVER s AS mx, min(growth_rate) OVER s AS mn
  FROM growth WINDOW s AS (PARTITION BY entity_code, entity_name))
SELECT entity_code, entity_name, count(*) AS changes,
  count(*) FILTER (WHERE trend = 'Positive') AS positive,
  count(*) FILTER (WHERE trend = 'Negative') AS negative,
  max(growth_rate) AS max_rate, CAST(min(period) FILTER (WHERE growth_rate = mx) AS INTEGER) AS max_period,
  min(growth_rate) AS min_rate, CAST(min(period) FILTER (WHERE growth_rate = mn) AS INTEGER) AS min_period,
  CAST(min(prev_period) AS INTEGER) AS first_period, CAST(max(period) AS INTEGER) AS last_period
FROM g GROUP BY entity_code, entity_name
