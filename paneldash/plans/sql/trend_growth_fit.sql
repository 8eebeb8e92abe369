SELECT entity_code, entity_name, count(*) AS n, exp(regr_slope(y, x)) - 1 AS annual_growth,
  CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2,
  exp(regr_intercept(y, x) + regr_slope(y, x) * 2019) AS fitted_2019
FROM (SELECT entity_code, entity_name, ln(value) AS y, CAST(period AS DOUBLE) AS x FROM leaves)
GROUP BY entity_code, entity_name HAVING count(*) >= 3
