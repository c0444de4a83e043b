SELECT run_id, edge_seq_num, entered_at, way_id, deviation_change,
    sum(coalesce(deviation_change, 0)) OVER (PARTITION BY run_id ORDER BY edge_seq_num, entered_at) AS cumulative_change
FROM (${parts/all_way_changes})
