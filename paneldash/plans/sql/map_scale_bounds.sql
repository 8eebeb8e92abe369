SELECT period, segment, min(log_value) AS min_log, max(log_value) AS max_log,
  count(*) AS economies FROM geo GROUP BY period, segment
