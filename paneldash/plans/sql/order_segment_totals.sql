WITH o AS (
  SELECT o_custkey, CAST(year(o_orderdate) AS INTEGER) AS period, CAST(o_totalprice AS DECIMAL(18,2)) AS price
  FROM orders WHERE o_orderdate IS NOT NULL),
j AS (
  SELECT o.*, c.c_name, c.c_mktsegment, n.n_regionkey, r.r_name
  FROM o JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN nation n ON c.c_nationkey = n.n_nationkey
  JOIN region r ON n.n_regionkey = r.r_regionkey),
dpanel AS (
  SELECT * FROM (
    SELECT 'C' || o_custkey AS entity_code, c_name AS entity_name, r_name AS region,
      CASE WHEN o_custkey % 50 = 0 THEN NULL ELSE c_mktsegment END AS segment, period,
      CAST(sum(price) AS DOUBLE) AS value
    FROM j GROUP BY o_custkey, c_name, r_name, c_mktsegment, period
    UNION ALL
    SELECT 'R' || n_regionkey, r_name || CASE n_regionkey % 3 WHEN 0 THEN ' (all income levels)'
        WHEN 1 THEN ' (IDA & IBRD countries)' ELSE '' END, NULL, NULL, period, CAST(sum(price) AS DOUBLE)
    FROM j GROUP BY n_regionkey, r_name, period
    UNION ALL
    SELECT 'WLD', 'World', NULL, NULL, period, CAST(sum(price) AS DOUBLE) FROM j GROUP BY period)
  WHERE period BETWEEN 1995 AND 2000 AND value > 0),
dleaves AS (
  SELECT * FROM dpanel
  WHERE entity_code NOT IN ('R0', 'R1', 'R2', 'R3', 'R4', 'WLD') AND segment IS NOT NULL)
SELECT period, segment, CAST(sum(CAST(value AS DECIMAL(38,2))) AS DOUBLE) AS value,
  count(*) AS entities
FROM dleaves GROUP BY period, segment
