SELECT segment, period, value, prev_period, prev_value, (value - prev_value) / prev_value AS growth_rate,
  CASE WHEN (value - prev_value) / prev_value >= 0 THEN 'Positive' ELSE 'Negative' END AS trend
FROM (SELECT *, lag(period) OVER w AS prev_period, lag(value) OVER w AS prev_value
      FROM segtot WINDOW w AS (PARTITION BY segment ORDER BY period))
WHERE prev_period IS NOT NULL
