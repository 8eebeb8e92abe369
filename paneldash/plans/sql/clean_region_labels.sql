SELECT DISTINCT entity_name, region_label FROM regional
