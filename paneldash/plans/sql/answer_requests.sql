WITH wk AS (SELECT period, count(*) AS n, max(value) AS v, max(label) AS l FROM kpi GROUP BY period)
SELECT r.request_id, r.selected_year, CASE WHEN wk.n = 1 THEN wk.v END AS world_value,
  CASE WHEN wk.n = 1 THEN wk.l END AS world_label, r.selected_country,
  g.growth_pct AS country_growth_pct, g.trend, coalesce(g.label, 'N/A') AS country_label
FROM dashboard_requests r
LEFT JOIN wk ON wk.period = r.selected_year
LEFT JOIN egrowth g ON g.entity_name = r.selected_country
