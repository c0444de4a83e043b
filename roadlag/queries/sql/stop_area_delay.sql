SELECT stop_id, count(*) AS n_reports, count(DISTINCT run_id) AS n_runs, count(DISTINCT route_short_name) AS n_routes,
    avg(deviation) AS avg_deviation
FROM (
    SELECT stop_id, run_id, route_short_name, deviation,
        round((lon - stop_lon) * 1e6) ^ 2 + round((lat - stop_lat) * 1e6) ^ 2 AS squared
    FROM bus_position JOIN stops ON stop_lon BETWEEN lon - 0.001 AND lon + 0.001
    WHERE stop_id IS NOT NULL AND sqrt(squared) <= 731.4613
    QUALIFY row_number() OVER (PARTITION BY run_id, datetime ORDER BY squared, stop_id) = 1
)
GROUP BY stop_id
