SELECT route_id, 'planned' AS layer, shape_id AS feature_id, n_points, line AS geometry
FROM (${shape_routes}) JOIN (${shape_lines}) USING (shape_id)
UNION ALL
SELECT route_id, 'matched', shape_id, sum(len(the_geom))::INT, string_agg(line, '|' ORDER BY edge_seq_num)
FROM (${shape_routes}) JOIN (${parts/edges}) USING (shape_id)
GROUP BY ALL
UNION ALL
SELECT route_id, 'gps', run_id::VARCHAR, count(*)::INT, string_agg(printf('%.6f,%.6f', lon, lat), ';' ORDER BY datetime)
FROM (SELECT DISTINCT route_id, scheduled_trip_id FROM trips) JOIN bus_position USING (scheduled_trip_id)
WHERE route_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
GROUP BY ALL
