WITH t AS (SELECT request_id, count(*) AS n FROM req_rows GROUP BY request_id),
m AS (SELECT request_id, count(*) AS n FROM req_matched GROUP BY request_id)
SELECT req.request_id, coalesce(t.n, 0) AS total_rows, coalesce(m.n, 0) AS matched_rows,
  CAST(ceil(coalesce(m.n, 0) / 10) AS BIGINT) AS pages
FROM req LEFT JOIN t USING (request_id) LEFT JOIN m USING (request_id)
