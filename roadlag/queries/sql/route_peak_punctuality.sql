SELECT route_short_name, datetime::DATE AS service_date, coalesce(${parts/peak}, 'off') AS peak, count(*) AS n_reports,
    count(DISTINCT run_id) AS n_runs, count(*) FILTER (deviation < -2) AS n_early,
        count(*) FILTER (deviation > 7) AS n_late,
    avg(deviation) AS avg_deviation,
    list(deviation ORDER BY deviation)[(count(*) + 1) // 2] AS median_deviation,
    list(deviation ORDER BY deviation)[(9 * count(*) + 9) // 10] AS p90_deviation
FROM bus_position
WHERE deviation IS NOT NULL
GROUP BY ALL
