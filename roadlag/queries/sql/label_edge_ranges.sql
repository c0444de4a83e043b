WITH ends AS (
    SELECT DISTINCT shape_id, edge_seq_num, way_id, the_geom[1].lon AS start_lon, the_geom[1].lat AS start_lat,
        the_geom[-1].lon AS end_lon, the_geom[-1].lat AS end_lat
    FROM matched_ways
), nearest AS (
    SELECT shape_id, edge_seq_num, side, line_num, point_num,
        round(abs(x - lon) * 1e6) AS dx, round(abs(y - lat) * 1e6) AS dy
    FROM (SELECT *, unnest([0, 1]) AS side, unnest([start_lon, end_lon]) AS x, unnest([start_lat, end_lat]) AS y
        FROM ends)
    JOIN (${road_points}) USING (way_id)
    WHERE dx < 100 AND dy < 100
    QUALIFY row_number() OVER (PARTITION BY shape_id, edge_seq_num, side ORDER BY dx + dy, line_num, point_num) = 1
)
SELECT ends.*, s.line_num AS start_line_num, s.point_num AS start_point_num,
    e.line_num AS end_line_num, e.point_num AS end_point_num
FROM ends
LEFT JOIN (SELECT * FROM nearest WHERE side = 0) s USING (shape_id, edge_seq_num)
LEFT JOIN (SELECT * FROM nearest WHERE side = 1) e USING (shape_id, edge_seq_num)
