WITH to_snap AS (
    SELECT (scheduled_trip_id, trip_start_time, vehicle_id, datetime) AS report,
        scheduled_trip_id, trip_start_time, vehicle_id, datetime, deviation, route_id, shape_id, lon, lat
    FROM (${stream_new_reports}) LEFT JOIN (${parts/trip_choice}) USING (scheduled_trip_id)
)
SELECT * EXCLUDE (report, lon, lat) FROM (${parts/snapped})
