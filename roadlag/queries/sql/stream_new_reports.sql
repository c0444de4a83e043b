SELECT * EXCLUDE (feed_id, poll_ts, entry_num, is_valid), feed_id, poll_ts
FROM (${parse_position_snapshots})
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY scheduled_trip_id, trip_start_time, vehicle_id, datetime ORDER BY poll_ts, feed_id, entry_num
) = 1
