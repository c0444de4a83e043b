SELECT shape_id, count(*) AS n_edges, max(edge_seq_num) + 1 - count(*) AS n_missing,
    count(*) FILTER (previous_end IS NOT NULL AND previous_end != the_geom[1]) AS n_breaks,
    count(*) FILTER (e.way_id IS NULL OR e.way_id NOT IN (SELECT way_id FROM roads)) AS n_unknown_ways,
    count(*) FILTER (start_point_num IS NULL OR end_point_num IS NULL) AS n_unranged,
    sum(coalesce(length, 0)) / nullif(any_value(length_km), 0) AS length_ratio
FROM (SELECT *, lag(the_geom[-1]) OVER (PARTITION BY shape_id ORDER BY edge_seq_num) AS previous_end
    FROM (${parts/edges})) e
JOIN (${label_edge_ranges}) USING (shape_id, edge_seq_num)
LEFT JOIN (${shape_lines}) USING (shape_id)
GROUP BY shape_id
