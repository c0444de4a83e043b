WITH snapped AS (${snap_positions})
SELECT m.run_id, datetime, m.edge_seq_num, m.route_id, m.shape_id, deviation, m.way_id, start_point_num, end_point_num,
    road_class, length, dist_meters, interp,
    sum(length) OVER (PARTITION BY m.run_id ORDER BY datetime) / nullif(length_km, 0) AS trip_dist_pct
FROM (${parts/filled}) m
LEFT JOIN (${parts/edges}) e ON e.shape_id = m.shape_id AND e.edge_seq_num = m.edge_seq_num
LEFT JOIN (${label_edge_ranges}) r ON r.shape_id = m.shape_id AND r.edge_seq_num = m.edge_seq_num
JOIN (${pending_runs}) p ON p.run_id = m.run_id
LEFT JOIN (${shape_lines}) s ON s.shape_id = p.shape_id
