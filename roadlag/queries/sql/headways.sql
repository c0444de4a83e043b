SELECT *, lag(run_id) OVER place AS previous_run_id,
    floor(epoch(arrived_at - lag(arrived_at) OVER place))::BIGINT AS headway_seconds
FROM (
    SELECT route_id, shape_id, edge_seq_num, run_id, min(datetime) AS arrived_at
    FROM bus_position_match
    WHERE shape_id IS NOT NULL AND edge_seq_num IS NOT NULL
    GROUP BY ALL
)
WINDOW place AS (PARTITION BY route_id, shape_id, edge_seq_num, arrived_at::DATE ORDER BY arrived_at, run_id)
