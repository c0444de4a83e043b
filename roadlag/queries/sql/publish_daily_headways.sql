WITH day_rows AS (
    SELECT DISTINCT * FROM bus_position_match WHERE datetime BETWEEN '2017-12-13' AND '2017-12-13 23:59:59'
), entries AS (
    WITH bus_position_match AS (FROM day_rows)
    SELECT run_id, shape_id, edge_seq_num,
        min(date_trunc('second', datetime + to_microseconds(round(seconds_after * 1e6)::BIGINT))) AS entry
    FROM (${interpolate_edge_entries})
    GROUP BY ALL
), visits AS (
    SELECT route_id, run_id, shape_id, edge_seq_num, coalesce(min(entry), min(datetime)) AS entered_at
    FROM day_rows LEFT JOIN entries USING (run_id, shape_id, edge_seq_num)
    GROUP BY ALL
), gaps AS (
    SELECT *, lag(run_id) OVER along AS previous_run_id,
        date_sub('second', lag(entered_at) OVER along, entered_at) AS headway
    FROM visits
    WINDOW along AS (PARTITION BY route_id, shape_id, edge_seq_num ORDER BY entered_at, run_id)
)
SELECT run_id, datetime, edge_seq_num, route_id, shape_id, interp, entered_at, previous_run_id, gaps.headway
FROM day_rows LEFT JOIN gaps USING (route_id, run_id, shape_id, edge_seq_num)
