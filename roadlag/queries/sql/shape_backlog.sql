SELECT shape_id, length_km AS shape_length, count(DISTINCT run_id) AS n_runs
FROM (${parts/day_reports})
JOIN (${parts/trip_shapes}) USING (scheduled_trip_id)
JOIN (${shape_lines}) USING (shape_id)
WHERE run_id NOT IN (
    SELECT run_id FROM bus_position_match WHERE datetime BETWEEN '2017-12-13 00:00:00' AND '2017-12-13 23:59:59'
)
GROUP BY ALL
