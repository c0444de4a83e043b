SELECT feed_id, poll_ts, entry_num, vehicle_id,
    CASE
        WHEN NOT is_valid THEN 'missing_key'
        WHEN lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) OR abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position'
        WHEN deviation IS NULL THEN 'no_deviation'
        WHEN epoch(poll_ts) - epoch(datetime) > 3600 THEN 'old_report'
    END AS reason
FROM (${parse_position_snapshots})
WHERE reason IS NOT NULL
UNION ALL
SELECT feed_id, poll_ts, -1, NULL, 'bad_body' FROM (${parts/polls}) WHERE NOT is_usable
