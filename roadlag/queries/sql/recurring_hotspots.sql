SELECT peak, way_id, start_point_num, end_point_num, count(*) AS n_days, min(service_date) AS first_date,
    max(service_date) AS last_date, sum(n_runs)::BIGINT AS n_runs, max(avg_deviation_change) AS worst_change,
    first(service_date ORDER BY avg_deviation_change DESC, service_date) AS worst_date
FROM (${peak_hotspots})
GROUP BY ALL
HAVING count(*) >= 2
