SELECT shape_id, count(DISTINCT scheduled_trip_id) AS ntrips, count(*) AS ngps
FROM (${parts/day_reports}) JOIN (${parts/trip_shapes}) USING (scheduled_trip_id)
GROUP BY shape_id
