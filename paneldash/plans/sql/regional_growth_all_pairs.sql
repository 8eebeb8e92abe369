WITH s AS (
  SELECT region_label, period, CAST(sum(CAST(value AS DECIMAL(38,6))) AS DOUBLE) AS value
  FROM regional WHERE period BETWEEN 1986 AND 2019 GROUP BY region_label, period)
SELECT a.region_label, a.period AS start_period, b.period AS end_period, a.value AS start_value,
  b.value AS end_value, (b.value - a.value) / a.value * 100 AS growth_pct
FROM s a JOIN s b ON a.region_label = b.region_label AND a.period < b.period
WHERE a.value > 0 AND b.value > 0
