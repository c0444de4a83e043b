SELECT way_id, start_point_num, end_point_num, count(DISTINCT shape_id) AS n_shapes,
    count(DISTINCT route_id) AS n_routes,
    count(DISTINCT scheduled_trip_id) AS n_trips, string_agg(DISTINCT route_id, ',' ORDER BY route_id) AS routes
FROM (${label_edge_ranges}) LEFT JOIN trips USING (shape_id)
WHERE start_point_num IS NOT NULL AND end_point_num IS NOT NULL
GROUP BY ALL
HAVING n_shapes >= 2
