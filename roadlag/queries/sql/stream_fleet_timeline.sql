WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY scheduled_trip_id ORDER BY datetime DESC, vehicle_id, trip_start_time DESC, poll_ts NULLS FIRST
    ) AS place
    FROM (FROM (${latest_positions}) UNION ALL BY NAME FROM (${stream_new_reports}))
), ever_current AS (
    FROM ranked QUALIFY place = min(place) OVER (PARTITION BY scheduled_trip_id ORDER BY poll_ts NULLS FIRST)
)
SELECT scheduled_trip_id, row_number() OVER along AS version, poll_ts AS valid_from,
    lead(poll_ts) OVER along AS valid_to, trip_start_time, vehicle_id, datetime, deviation, lat, lon, route_short_name
FROM ever_current
WINDOW along AS (PARTITION BY scheduled_trip_id ORDER BY poll_ts NULLS FIRST)
