WITH trace AS (
    SELECT shape_id AS id, shape_pt_lon::DOUBLE AS lon, shape_pt_lat::DOUBLE AS lat,
        printf('%.6f,%.6f', lon, lat) AS vertex,
        row_number() OVER (PARTITION BY shape_id ORDER BY shape_pt_sequence, shape_pt_lon, shape_pt_lat) AS n
    FROM (${drop_points_near_stops})
    WHERE ${parts/is_usable_point}
)
SELECT id AS shape_id, count(*)::INT AS n_points, string_agg(trace.vertex, ';' ORDER BY n) AS line,
    count(kept.vertex)::INT AS n_simple, string_agg(kept.vertex, ';' ORDER BY n) AS simple_line
FROM trace LEFT JOIN (${parts/simplified}) kept USING (id, n)
GROUP BY id
