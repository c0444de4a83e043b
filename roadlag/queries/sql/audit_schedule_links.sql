SELECT * FROM (
    SELECT 'unknown_trip' AS problem, scheduled_trip_id::VARCHAR AS entity_id, count(*) AS n_rows
    FROM bus_position ANTI JOIN trips USING (scheduled_trip_id) GROUP BY ALL
    UNION ALL
    SELECT 'ambiguous_trip', scheduled_trip_id::VARCHAR, count(*) FROM trips GROUP BY ALL
        HAVING count(DISTINCT shape_id) > 1
    UNION ALL
    SELECT 'trip_without_shape', scheduled_trip_id::VARCHAR, count(*) FROM trips GROUP BY ALL HAVING count(shape_id) = 0
    UNION ALL
    SELECT 'missing_shape', shape_id, count(*) FROM trips ANTI JOIN shapes USING (shape_id) GROUP BY ALL
    UNION ALL
    SELECT 'unused_shape', shape_id, count(*) FROM shapes ANTI JOIN trips USING (shape_id) GROUP BY ALL
    UNION ALL
    SELECT 'sequence_clash', shape_id, count(*)
    FROM shapes
    WHERE shape_id IN (
        SELECT shape_id FROM shapes WHERE ${parts/is_usable_point}
        GROUP BY shape_id, shape_pt_sequence HAVING count(DISTINCT (shape_pt_lon, shape_pt_lat)) > 1
    )
    GROUP BY ALL
)
WHERE entity_id IS NOT NULL
