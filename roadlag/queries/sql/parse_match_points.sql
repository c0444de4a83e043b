SELECT shape_id, (place - 1)::INT AS shape_pt_sequence,
    unnest(from_json(point, '{
        "lon": "DOUBLE", "lat": "DOUBLE", "type": "VARCHAR", "edge_index": "BIGINT",
        "distance_along_edge": "DOUBLE", "distance_from_trace_point": "DOUBLE"
    }'))
FROM (
    SELECT shape_id, unnest(points) AS point, generate_subscripts(points, 1) AS place
    FROM (SELECT shape_id, json_extract(body, '$.matched_points[*]') AS points FROM (${parts/edge_answers}))
)
