SELECT 'map' AS chart, period, entity_code, entity_name,
  coalesce(entity_name, 'NA') || ' <br>PIB: ' || value_label AS text FROM geo
UNION ALL
SELECT 'top10', period, entity_code, entity_name,
  'Pays: ' || coalesce(entity_name, 'NA') || ' <br>PIB: ' || label FROM top10
