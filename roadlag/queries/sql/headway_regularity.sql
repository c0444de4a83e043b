SELECT route_id, shape_id, date_trunc('hour', arrived_at) AS hour_start, count(*) AS n_headways,
    count(*) FILTER (headway_seconds < 120) AS n_bunched, avg(headway_seconds) AS avg_headway,
    max(headway_seconds) AS max_headway, sum(headway_seconds ^ 2) / nullif(2 * sum(headway_seconds), 0) AS expected_wait
FROM (${headways})
WHERE headway_seconds IS NOT NULL
GROUP BY ALL
