SELECT e.*,
    list({lon: lon, lat: lat} ORDER BY shape_seq_num) AS the_geom,
    string_agg(printf('%.6f,%.6f', lon, lat), ';' ORDER BY shape_seq_num) AS line
FROM (
    SELECT shape_id, place - 1 AS edge_seq_num,
        nullif(array_to_string(edge ->> '$.names[*]', ' / '), '') AS names,
        unnest(from_json(edge, '{
            "way_id": "BIGINT", "id": "BIGINT", "begin_shape_index": "BIGINT", "end_shape_index": "BIGINT",
            "begin_heading": "DOUBLE", "end_heading": "DOUBLE", "weighted_grade": "DOUBLE", "speed": "INTEGER",
            "road_class": "VARCHAR", "length": "DOUBLE"
        }'))
    FROM (
        SELECT shape_id, unnest(edges) AS edge, generate_subscripts(edges, 1) AS place
        FROM (SELECT shape_id, json_extract(body, '$.edges[*]') AS edges FROM (${parts/edge_answers}))
    )
) e
JOIN (${decode_match_shapes}) v ON v.shape_id = e.shape_id AND shape_seq_num BETWEEN begin_shape_index
    AND end_shape_index
GROUP BY ALL
