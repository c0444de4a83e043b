-- Each row of `to_snap` (report, shape_id, lon, lat) with its nearest edge.
SELECT to_snap.* EXCLUDE (shape_id), nearest.* EXCLUDE (report)
FROM to_snap
LEFT JOIN (
    SELECT report, shape_id, edge_seq_num::INT AS edge_seq_num, way_id,
        ceil(round(min(d.metres), 6))::BIGINT AS dist_meters
    FROM (
        SELECT report, shape_id, edge_seq_num, way_id, (${parts/segment_distances}) AS d
        FROM to_snap
        JOIN (
            SELECT shape_id, edge_seq_num, way_id, unnest(the_geom) AS a, unnest(the_geom[2:] || [the_geom[-1]]) AS b
            FROM matched_ways
        ) USING (shape_id)
        WHERE ${parts/near_segment}
    )
    GROUP BY report, shape_id, edge_seq_num, way_id
    HAVING min(d.planar) <= 0.0007314613
    QUALIFY row_number() OVER (PARTITION BY report ORDER BY dist_meters, edge_seq_num) = 1
) nearest USING (report)
