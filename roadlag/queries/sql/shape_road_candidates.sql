SELECT shape_id, shape_pt_sequence, shape_pt_lon, shape_pt_lat, way_id,
    ceil(round(min(d.metres), 6))::BIGINT AS dist_meters,
    row_number() OVER (
        PARTITION BY shape_id, shape_pt_sequence, shape_pt_lon, shape_pt_lat ORDER BY dist_meters, way_id
    )::INT AS candidate_rank
FROM (
    SELECT *, (${parts/segment_distances}) AS d
    FROM (SELECT *, shape_pt_lon::DOUBLE AS lon, shape_pt_lat::DOUBLE AS lat FROM shapes WHERE ${parts/is_usable_point})
    JOIN (${parts/road_pieces}) ON ${parts/near_segment}
)
GROUP BY shape_id, shape_pt_sequence, shape_pt_lon, shape_pt_lat, way_id
HAVING min(d.planar) <= 0.0007314613
