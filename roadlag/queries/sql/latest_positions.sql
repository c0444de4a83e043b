SELECT run_id, scheduled_trip_id, trip_start_time, vehicle_id, datetime, deviation, lat, lon, route_short_name,
    direction_num, direction_text, trip_end_time, trip_headsign
FROM bus_position
QUALIFY row_number() OVER (PARTITION BY scheduled_trip_id ORDER BY datetime DESC, vehicle_id, trip_start_time DESC) = 1
