SELECT run_id, scheduled_trip_id, shape_id, route_id, count(*) AS n_reports
FROM (${parts/day_reports}) JOIN (${parts/trip_choice}) USING (scheduled_trip_id)
WHERE run_id NOT IN (SELECT run_id FROM bus_position_match)
GROUP BY ALL
