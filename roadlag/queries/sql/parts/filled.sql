-- The rows of `snapped`, and one for each stored edge that consecutive reports skip.
SELECT run_id, datetime, edge_seq_num, route_id, shape_id, way_id, deviation, dist_meters, 0 AS interp FROM snapped
UNION ALL
SELECT run_id, datetime, e.edge_seq_num::INT, route_id, e.shape_id, e.way_id, deviation, NULL, 1
FROM (SELECT *, lead(edge_seq_num) OVER (PARTITION BY run_id ORDER BY datetime) AS next_edge FROM snapped) s
JOIN (${parts/edges}) e ON e.shape_id = s.shape_id AND e.edge_seq_num > s.edge_seq_num AND e.edge_seq_num < next_edge
