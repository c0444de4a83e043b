SELECT feed_id, poll_ts, (place - 1)::INT AS entry_num,
    try_cast(regexp_extract(field['tripid'], '^[+-]?[0-9]+$') AS BIGINT) AS scheduled_trip_id,
    try_strptime(field['tripstarttime'], '%Y-%m-%dT%H:%M:%S') AS trip_start_time,
    field['vehicleid'] AS vehicle_id,
    try_strptime(field['datetime'], '%Y-%m-%dT%H:%M:%S') AS datetime,
    try_cast(field['deviation'] AS DOUBLE) AS deviation,
    try_cast(field['lat'] AS DOUBLE) AS lat,
    try_cast(field['lon'] AS DOUBLE) AS lon,
    field['routeid'] AS route_short_name,
    try_cast(regexp_extract(field['directionnum'], '^[+-]?[0-9]+$') AS INT) AS direction_num,
    field['directiontext'] AS direction_text,
    try_strptime(field['tripendtime'], '%Y-%m-%dT%H:%M:%S') AS trip_end_time,
    field['tripheadsign'] AS trip_headsign,
    scheduled_trip_id IS NOT NULL AND trip_start_time IS NOT NULL AND vehicle_id IS NOT NULL
        AND datetime IS NOT NULL AS is_valid
FROM (
    SELECT *, map_from_entries(
        list_transform(map_entries(try_cast(entry AS MAP(VARCHAR, VARCHAR))), lambda e: (lower(e.key), e.value))
    ) AS field
    FROM (SELECT feed_id, poll_ts, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM (${parts/polls}))
)
