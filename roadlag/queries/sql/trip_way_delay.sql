SELECT scheduled_trip_id, datetime::DATE AS trip_date, m.way_id,
    first(deviation ORDER BY datetime, edge_seq_num, run_id) AS way_start_deviation,
    last(deviation ORDER BY datetime, edge_seq_num, run_id) AS way_end_deviation,
    way_end_deviation - way_start_deviation AS deviation_change,
    string_agg(DISTINCT line, '|' ORDER BY line) AS way_geom
FROM bus_position_match m
JOIN trip_run_vehicle r ON r.id = run_id
LEFT JOIN (${parts/edges}) USING (shape_id, edge_seq_num)
WHERE m.way_id IS NOT NULL
GROUP BY scheduled_trip_id, trip_date, m.way_id
