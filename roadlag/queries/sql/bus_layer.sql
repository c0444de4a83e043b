SELECT way_id, name, type, z_order, geometry FROM (${parts/roads}) SEMI JOIN matched_ways USING (way_id)
