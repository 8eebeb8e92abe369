WITH shown AS (
  SELECT DISTINCT request_id, selected_year, period FROM (
    SELECT request_id, selected_year, unnest([1990, 2000, 2008, 2009, 2010, 2019]) AS period FROM dashboard_requests
    UNION ALL
    SELECT request_id, selected_year, selected_year FROM dashboard_requests WHERE selected_year IS NOT NULL))
SELECT s.request_id, k.period, k.value, coalesce(k.period = s.selected_year, false) AS is_selected, k.label
FROM shown s JOIN kpi k ON k.period = s.period
