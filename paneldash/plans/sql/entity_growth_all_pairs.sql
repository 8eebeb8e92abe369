SELECT a.entity_code, a.entity_name, a.period AS start_period, b.period AS end_period,
  a.value AS start_value, b.value AS end_value, (b.value - a.value) / a.value * 100 AS growth_pct
FROM leaves a JOIN leaves b
  ON a.entity_code IS NOT DISTINCT FROM b.entity_code AND a.entity_name IS NOT DISTINCT FROM b.entity_name
  AND a.period < b.period
