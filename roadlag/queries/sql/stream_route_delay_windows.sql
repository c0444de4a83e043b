SELECT route_short_name, time_bucket(INTERVAL 5 MINUTE, datetime) AS window_start, count(*) AS n_reports,
    count(DISTINCT vehicle_id) AS n_vehicles, avg(deviation) AS avg_deviation, max(deviation) AS max_deviation
FROM (${parts/timely_reports})
GROUP BY ALL
