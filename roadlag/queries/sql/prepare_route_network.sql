WITH extended AS (${parts/extended_edges}), figures AS (
    WITH matched_ways AS (SELECT * FROM extended)
    SELECT shape_id, source, count(*) AS n_edges, count(start_point_num + end_point_num) AS n_ranged,
        count(DISTINCT extended.way_id) AS n_ways, sum(length) AS matched_km
    FROM extended JOIN (${label_edge_ranges}) USING (shape_id, edge_seq_num)
    GROUP BY ALL
)
SELECT shape_id, coalesce(n_points, 0) AS n_points, coalesce(source, 'none') AS source, coalesce(n_edges, 0) AS n_edges,
    coalesce(n_ranged, 0) AS n_ranged, coalesce(n_ways, 0) AS n_ways, coalesce(matched_km, 0) AS matched_km
FROM (SELECT DISTINCT shape_id FROM shapes WHERE shape_id IS NOT NULL)
LEFT JOIN (${prepare_shape_lines}) USING (shape_id)
LEFT JOIN figures USING (shape_id)
