SELECT entity_code, entity_name, period, position AS rank,
  CAST(lag(period) OVER w AS INTEGER) AS prev_period, CAST(lag(position) OVER w AS INTEGER) AS prev_rank,
  CAST(lag(position) OVER w - position AS INTEGER) AS rank_change
FROM detail_ranked WINDOW w AS (PARTITION BY entity_code, entity_name ORDER BY period)
