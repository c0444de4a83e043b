WITH arrivals AS MATERIALIZED (${stop_arrivals}), journeys AS (
    SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, a.route_id, a.arrived_at AS datetime,
        date_diff('second', a.arrived_at, b.arrived_at) AS seconds
    FROM arrivals a JOIN arrivals b ON a.run_id = b.run_id AND b.stop_km > a.stop_km AND b.arrived_at > a.arrived_at
)
SELECT from_stop_id, to_stop_id, coalesce(${parts/peak}, 'off') AS peak, count(*) AS n_journeys,
    count(DISTINCT route_id) AS n_routes, count(DISTINCT datetime::DATE) AS n_days, avg(seconds) AS avg_seconds,
    list(seconds ORDER BY seconds)[(50 * count(*) + 99) // 100] AS median_seconds,
    list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds
FROM journeys
GROUP BY 1, 2, 3
