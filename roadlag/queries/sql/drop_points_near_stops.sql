SELECT shape_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon, shape_dist_traveled
FROM shapes
WHERE NOT EXISTS (
    SELECT 1 FROM stops
    WHERE stop_lon BETWEEN shape_pt_lon - 0.001 AND shape_pt_lon + 0.001
        AND sqrt((stop_lon - shape_pt_lon) ^ 2 + (stop_lat - shape_pt_lat) ^ 2) <= 0.00014629226
)
