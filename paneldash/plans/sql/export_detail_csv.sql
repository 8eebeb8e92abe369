SELECT entity_name, region, segment, period, value_label FROM detail
