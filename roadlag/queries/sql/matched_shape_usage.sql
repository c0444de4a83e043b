SELECT shape_id, length_km AS shape_length, ntrips
FROM (${shape_activity}) JOIN (${shape_lines}) USING (shape_id) SEMI JOIN matched_ways USING (shape_id)
