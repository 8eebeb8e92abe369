SELECT CAST(row_number() OVER (ORDER BY segment) AS INTEGER) AS position, segment
FROM (SELECT DISTINCT segment FROM leaves WHERE segment IS NOT NULL)
