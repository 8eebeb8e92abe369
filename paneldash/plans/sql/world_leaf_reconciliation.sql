WITH w AS (SELECT period, CAST(sum(CAST(value AS DECIMAL(38,6))) AS DOUBLE) AS world_value
           FROM world GROUP BY period),
l AS (SELECT period, CAST(sum(CAST(value AS DECIMAL(38,6))) AS DOUBLE) AS leaf_value
      FROM leaves GROUP BY period)
SELECT coalesce(w.period, l.period) AS period, world_value, leaf_value, leaf_value / world_value AS leaf_share
FROM w FULL OUTER JOIN l ON w.period = l.period
