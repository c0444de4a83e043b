SELECT shape_id,
    CASE
        WHEN NOT json_valid(body) THEN 'not JSON'
        WHEN json_type(body, '$.edges') IS DISTINCT FROM 'ARRAY' THEN 'no edges'
        WHEN json_type(body, '$.shape') IS DISTINCT FROM 'VARCHAR' THEN 'no shape'
        WHEN json_type(body, '$.matched_points') IS DISTINCT FROM 'ARRAY' THEN 'no matched points'
    END AS problem,
    coalesce(n_edges, 0)::INT AS n_edges, coalesce(n_vertices, 0) AS n_vertices, coalesce(n_points, 0)::INT AS n_points
FROM match_responses
LEFT JOIN (SELECT shape_id, count(*) AS n_edges FROM (${parts/answer_edges}) GROUP BY ALL) USING (shape_id)
LEFT JOIN (SELECT shape_id, count(*) AS n_vertices FROM (${decode_match_shapes}) GROUP BY ALL) USING (shape_id)
LEFT JOIN (SELECT shape_id, count(*) AS n_points FROM (${parse_match_points}) GROUP BY ALL) USING (shape_id)
WHERE kind = 'edges'
