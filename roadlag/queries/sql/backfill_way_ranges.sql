SELECT run_id, datetime, m.shape_id, m.edge_seq_num, m.way_id, deviation, r.start_point_num, r.end_point_num
FROM bus_position_match m LEFT JOIN (${label_edge_ranges}) r USING (shape_id, edge_seq_num, way_id)
