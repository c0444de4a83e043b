SELECT vehicle_id, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS n_reports,
    count(DISTINCT scheduled_trip_id) AS n_trips
FROM (
    SELECT *, count(*) FILTER (silence > 120) OVER (PARTITION BY vehicle_id ORDER BY datetime) AS spell
    FROM (
        SELECT *, epoch(datetime - lag(datetime) OVER (PARTITION BY vehicle_id ORDER BY datetime)) AS silence
        FROM (${parts/timely_reports})
    )
)
GROUP BY vehicle_id, spell
