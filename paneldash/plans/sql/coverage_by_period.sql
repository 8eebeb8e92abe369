SELECT period, segment, count(*) AS entities, count(entity_code) AS coded,
  count(entity_name) AS named FROM leaves GROUP BY period, segment
