SELECT shape_id, edge_seq_num, count(*) AS n_runs, avg(change) AS avg_deviation_change,
    max(change) AS max_deviation_change
FROM (
    SELECT shape_id, edge_seq_num, last(deviation ORDER BY datetime) - first(deviation ORDER BY datetime) AS change
    FROM (${stream_snap_positions})
    WHERE edge_seq_num IS NOT NULL
    GROUP BY scheduled_trip_id, trip_start_time, vehicle_id, shape_id, edge_seq_num
    HAVING count(*) >= 2
)
WHERE change IS NOT NULL
GROUP BY ALL
