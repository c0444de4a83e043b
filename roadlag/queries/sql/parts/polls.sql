SELECT feed_id, poll_ts, coalesce(json_type(body, '$.BusPositions') = 'ARRAY', false) AS is_usable,
    json_extract(body, '$.BusPositions[*]') AS entries
FROM (SELECT DISTINCT feed_id, poll_ts, CASE WHEN json_valid(body) THEN body::JSON END AS body FROM feed_snapshots)
