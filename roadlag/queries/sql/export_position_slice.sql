SELECT run_id, scheduled_trip_id, trip_start_time, vehicle_id, datetime, deviation, lat, lon, route_short_name,
    direction_num, direction_text, trip_end_time, trip_headsign
FROM (${parts/day_reports})
