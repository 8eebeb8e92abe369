SELECT entity_code, entity_name, period, prev_period, CAST(period - prev_period - 1 AS INTEGER) AS gap_years
FROM growth WHERE period - prev_period > 1
