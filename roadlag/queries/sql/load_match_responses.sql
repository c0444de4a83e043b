SELECT * EXCLUDE (the_geom) FROM (${parts/answer_edges}) ANTI JOIN matched_ways USING (shape_id)
