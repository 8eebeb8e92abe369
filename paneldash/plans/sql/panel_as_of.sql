SELECT entity_code, entity_name, period, region, segment, value, file_name, line_no, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY entity_code, entity_name, period
                                   ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
      FROM registered WHERE received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
WHERE rn = 1
