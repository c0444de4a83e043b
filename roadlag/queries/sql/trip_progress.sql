SELECT run_id, datetime, edge_seq_num,
    sum(length) OVER so_far / nullif(length_km, 0) AS trip_dist_pct,
    sum(length) FILTER (visit = 1) OVER so_far / nullif(length_km, 0) AS distinct_dist_pct
FROM (
    SELECT *, min(shape_id) OVER (PARTITION BY run_id) AS run_shape,
        row_number() OVER (PARTITION BY run_id, shape_id, edge_seq_num ORDER BY datetime) AS visit
    FROM (SELECT DISTINCT * FROM bus_position_match)
) m
LEFT JOIN (${shape_lines}) s ON s.shape_id = run_shape
WINDOW so_far AS (PARTITION BY run_id ORDER BY datetime)
