WITH distances AS (
    SELECT run_id, sum((${parts/geodesic_metres})) / 1000 AS km
    FROM (
        SELECT run_id, lon, lat, lead(lon) OVER run AS next_lon, lead(lat) OVER run AS next_lat
        FROM bus_position
        WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0)
        WINDOW run AS (PARTITION BY run_id ORDER BY datetime)
    )
    GROUP BY run_id
)
SELECT run_id, count(*) AS n_reports, min(datetime) AS first_seen, max(datetime) AS last_seen,
    floor(max(gap))::BIGINT AS max_gap_seconds,
    first(deviation ORDER BY datetime) FILTER (deviation IS NOT NULL) AS start_deviation,
    last(deviation ORDER BY datetime) FILTER (deviation IS NOT NULL) AS end_deviation,
    end_deviation - start_deviation AS deviation_change, coalesce(any_value(km), 0) AS distance_km
FROM (SELECT *, epoch(datetime - lag(datetime) OVER (PARTITION BY run_id ORDER BY datetime)) AS gap FROM bus_position)
LEFT JOIN distances USING (run_id)
GROUP BY run_id
