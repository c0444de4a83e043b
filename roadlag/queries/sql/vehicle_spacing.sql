WITH positions AS (
    SELECT route_id, shape_id, date_trunc('minute', datetime) AS minute_start, run_id,
        last(edge_seq_num ORDER BY datetime) AS edge_seq_num
    FROM (${parts/observed})
    WHERE shape_id IS NOT NULL AND edge_seq_num IS NOT NULL
    GROUP BY ALL
), edges AS (${parts/edges})
SELECT * EXCLUDE (leader_edge),
    CASE WHEN leader_edge IS NOT NULL THEN (
        SELECT coalesce(sum(length), 0) FROM edges e
        WHERE e.shape_id = p.shape_id AND e.edge_seq_num >= p.edge_seq_num AND e.edge_seq_num < leader_edge
    ) END AS gap_km
FROM (
    SELECT *, lead(run_id) OVER queue AS leader_run_id, lead(edge_seq_num) OVER queue AS leader_edge
    FROM positions
    WINDOW queue AS (PARTITION BY route_id, shape_id, minute_start ORDER BY edge_seq_num, run_id)
) p
