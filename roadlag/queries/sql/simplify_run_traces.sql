WITH trace AS (
    SELECT run_id AS id, datetime, lon, lat, deviation, row_number() OVER (PARTITION BY run_id ORDER BY datetime) AS n
    FROM bus_position
    WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0)
)
SELECT id AS run_id, datetime, (row_number() OVER (PARTITION BY id ORDER BY n) - 1)::INT AS point_num, lon, lat,
    deviation
FROM (${parts/simplified})
