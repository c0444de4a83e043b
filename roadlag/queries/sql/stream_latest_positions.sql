SELECT scheduled_trip_id, trip_start_time, vehicle_id, datetime, deviation, lat, lon, route_short_name, source
FROM (
    SELECT *, 'history' AS source FROM (${latest_positions})
    UNION ALL BY NAME
    SELECT *, 'feed' AS source FROM (${stream_new_reports})
)
QUALIFY row_number() OVER (
    PARTITION BY scheduled_trip_id ORDER BY datetime DESC, vehicle_id, trip_start_time DESC, source = 'feed'
) = 1
