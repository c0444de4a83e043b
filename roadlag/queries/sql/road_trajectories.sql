SELECT way_id, run_id, count(*)::INT AS n_points, min(datetime) AS first_seen, max(datetime) AS last_seen,
    string_agg(printf('%.6f,%.6f', lon, lat), ';' ORDER BY datetime) AS line,
    string_agg(floor(epoch(datetime - entered_at))::BIGINT, ';' ORDER BY datetime) AS offsets
FROM (
    SELECT way_id, run_id, datetime, lon, lat, min(datetime) OVER (PARTITION BY way_id, run_id) AS entered_at
    FROM (${parts/observed}) JOIN bus_position USING (run_id, datetime)
    WHERE way_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
)
GROUP BY way_id, run_id
