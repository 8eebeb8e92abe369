SELECT segment, start_value, end_value, (end_value - start_value) / start_value * 100 AS growth_pct
FROM (SELECT segment, max(value) FILTER (WHERE period = 1986) AS start_value,
        max(value) FILTER (WHERE period = 2019) AS end_value
      FROM segtot WHERE period IN (1986, 2019) GROUP BY segment)
