WITH entries AS (
    SELECT *, {trip: scheduled_trip_id, vehicle: vehicle_id, time: datetime}::JSON AS sighting
        FROM (${parse_position_snapshots})
), usable AS (
    SELECT feed_id, poll_ts, lag(poll_ts) OVER (PARTITION BY feed_id ORDER BY poll_ts) AS previous_ts
    FROM (${parts/polls})
    WHERE is_usable
)
SELECT feed_id, poll_ts, entry_num, scheduled_trip_id, vehicle_id, datetime, deviation, lat, lon
FROM entries e JOIN usable USING (feed_id, poll_ts)
WHERE CASE
    WHEN previous_ts IS NULL THEN sighting NOT IN (
        SELECT {trip: scheduled_trip_id, vehicle: vehicle_id, time: datetime}::JSON FROM (${latest_positions})
    )
    ELSE NOT EXISTS (SELECT 1 FROM entries p WHERE p.feed_id = e.feed_id AND p.poll_ts = previous_ts
        AND p.sighting = e.sighting)
END
