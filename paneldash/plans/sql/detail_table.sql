SELECT period, position, entity_name, entity_code, region, segment, value, value_label FROM detail_ranked
