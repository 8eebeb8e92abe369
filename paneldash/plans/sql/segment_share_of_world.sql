WITH w AS (SELECT period, CAST(sum(CAST(value AS DECIMAL(38,6))) AS DOUBLE) AS world_value
           FROM world GROUP BY period)
SELECT s.period, s.segment, s.value, w.world_value, s.value / w.world_value AS share
FROM segtot s LEFT JOIN w ON s.period = w.period
