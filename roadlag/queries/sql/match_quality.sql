SELECT route_id, datetime::DATE AS service_date, count(DISTINCT run_id) AS n_runs,
    count(*) FILTER (interp = 0) AS n_reports,
    count(*) FILTER (interp = 0 AND edge_seq_num IS NULL) AS n_unmatched,
    count(*) FILTER (interp = 1) AS n_filled,
    count(*) FILTER (edge_seq_num < previous_edge) AS n_backward,
    avg(dist_meters) FILTER (interp = 0) AS avg_dist_meters,
    max(dist_meters) FILTER (interp = 0) AS max_dist_meters
FROM (SELECT DISTINCT * FROM bus_position_match)
LEFT JOIN (
    SELECT run_id, datetime, edge_seq_num,
        lag(edge_seq_num) OVER (PARTITION BY run_id ORDER BY datetime, edge_seq_num) AS previous_edge
    FROM (${parts/observed})
    WHERE edge_seq_num IS NOT NULL
) USING (run_id, datetime, edge_seq_num)
GROUP BY ALL
