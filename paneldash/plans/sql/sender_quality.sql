WITH q AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept
           FROM feed_outcome GROUP BY file_name)
SELECT m.sender, count(*) AS files, count(q.lines) AS landed_files,
  coalesce(sum(q.lines), 0) AS lines, coalesce(sum(q.kept), 0) AS kept,
  CASE WHEN coalesce(sum(q.lines), 0) > 0
       THEN CAST(sum(q.lines) - sum(q.kept) AS DOUBLE) / sum(q.lines) END AS reject_share
FROM manifest m LEFT JOIN q USING (file_name) GROUP BY m.sender
