SELECT 'world_series' AS table_name, count(*) AS rows FROM world
UNION ALL SELECT 'segment_totals', count(*) FROM segtot
UNION ALL SELECT 'segment_choices', count(DISTINCT segment) FROM leaves
UNION ALL SELECT 'country_choices', count(DISTINCT entity_name) FROM leaves
UNION ALL SELECT 'regional_growth', count(*) FROM (
  SELECT region_label FROM regional GROUP BY region_label
  HAVING coalesce(sum(value) FILTER (WHERE period = 1986), 0) > 0
     AND coalesce(sum(value) FILTER (WHERE period = 2019), 0) > 0)
