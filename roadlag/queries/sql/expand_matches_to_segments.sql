SELECT run_id, datetime, edge_seq_num, way_id, line_num, point_num, deviation,
    printf('%.6f,%.6f;%.6f,%.6f', lon, lat, next_lon, next_lat) AS segment
FROM (SELECT DISTINCT * FROM (${backfill_way_ranges})) JOIN (${road_segments}) USING (way_id)
WHERE point_num BETWEEN start_point_num AND end_point_num OR point_num BETWEEN end_point_num AND start_point_num
