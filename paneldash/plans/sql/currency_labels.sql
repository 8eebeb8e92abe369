SELECT entity_code, entity_name, period, value, '$' || format('{:,.2f}', round_even(value / 1e12, 2)) || ' T' AS label_t,
  '$' || format('{:,.2f}', round_even(value / 1e9, 2)) || ' B' AS label_b, '$' || replace(format('{:,.0f}', round_even(value, 0)), ',', ' ') AS label_units FROM panel
