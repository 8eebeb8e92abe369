WITH rg AS (SELECT DISTINCT request_id, period, segment FROM (
    SELECT request_id, selected_year AS period, unnest(selected_groups) AS segment
    FROM dashboard_requests WHERE selected_year IS NOT NULL))
SELECT request_id, CAST(pos AS INTEGER) AS position, entity_name, entity_code, segment, value
FROM (SELECT rg.request_id, d.entity_name, d.entity_code, d.segment, d.value,
        row_number() OVER (PARTITION BY rg.request_id ORDER BY d.value DESC,
          d.entity_name ASC NULLS LAST, d.entity_code ASC NULLS LAST) AS pos
      FROM rg JOIN detail d ON d.period = rg.period AND d.segment = rg.segment)
WHERE pos <= 10
