SELECT s.*, ${parts/range_line} AS line
FROM (
    SELECT way_id, r.start_point_num, r.end_point_num, count(*) AS n_reports, count(DISTINCT run_id) AS n_runs,
        avg(deviation) AS avg_deviation, avg((deviation BETWEEN -2 AND 7)::INT) AS on_time_share
    FROM (${parts/observed}) JOIN (${label_edge_ranges}) r USING (shape_id, edge_seq_num, way_id)
    WHERE deviation IS NOT NULL AND r.start_point_num IS NOT NULL AND r.end_point_num IS NOT NULL
    GROUP BY ALL
) s
JOIN (${parts/roads}) USING (way_id)
