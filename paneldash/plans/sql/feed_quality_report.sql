SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept,
  count(*) FILTER (WHERE reason = 'bad_year') AS bad_year,
  count(*) FILTER (WHERE reason = 'bad_value') AS bad_value,
  count(*) FILTER (WHERE reason = 'not_positive') AS not_positive,
  count(*) FILTER (WHERE reason = 'out_of_range') AS out_of_range
FROM feed_outcome GROUP BY file_name
